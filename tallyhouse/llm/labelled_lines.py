"""The small labelled table that the personal-data tagger learns from.

All names and numbers are invented.  Every sentence is combined with every value;
words of a value carry its kind, all others none.
"""

from __future__ import annotations

SENTENCES = [
    "{}",
    "Please write to {} before Friday.",
    "You can reach us at {} or ask at the front desk.",
    "contact: {}",
    "The form lists {} and two other entries for 12 people",
    "Her details are {}, as she told us in May 2016.",
    "- {} (new)",
    "Since then, {} has been used again and again by the office.",
    "Kontakt: {} oder am Empfang fragen.",
]

#: Spellings of each kind of data; most of them are not covered by the well-formed patterns.
VALUES = {
    "email": [
        "anna.berg@example.org", "jo-27@mail4.example.com", "anna(at)example.org", "anna[at]example.org", "anna [at] example [dot] org",
        "anna (at) example (dot) org", "anna.berg (at) example.org", "anna.berg [at] example.org", "anna @ example.org", "<anna@example.org>",
    ],
    "ip": [
        "192.0.2.17", "198.51.100.204", "10.0.20.3", "192.0.2[.]17", "198[.]51[.]100[.]204", "192.0.2.17/24", "198.51.100.4:8080",
        "2001:db8:0:0:0:0:0:1", "2001:db8::17",
    ],
    "card": [
        "4000 1234 5678 9010", "4000-1234-5678-9010", "4000123456789010", "4000.1234.5678.9010", "4000/1234/5678/9010", "3700 123456 78901",
    ],
    "phone": [
        "+1 (017) 555-0134", "+49 30 5550134", "+15550134777", "555-0134", "555-010-0134", "(555) 010-0134", "(0555) 0134-77", "0555 0134777",
        "0555/0134777", "555.010.0134", "0555-0134777", "0049 30 5550134", "0555 01 34 77 89",
    ],
}

#: Values that look alike but are nobody's data.
OTHERS = [
    "2016-04-12", "12/05/2016", "12.05.2016", "10:30", "1,200.50", "$45.00", "v2.10.3", "INV-20388", "page 12 of 30", "1998-2004", "No. 7",
    "3.", "4.0.", "52.5200, 13.4050", "x = 10", "50%", "(17)", "[3]", "the third one", "Room 204", "12 kg", "1 000 000", "3 x 4", "#12",
    '"3fdf5a35c7b8d733c0b5c7d3"', "3fdf5a35c7b8d733c0b5c7d364eda8ac", "AKIA5EXAMPLE7KEY22Q", "https://example.org/a/12", "a/b", "e.g. this",
    "nothing (at all)", "12-14", "2nd", "A4", "ISO 9001", "1/2", "100,000", "5 o'clock", "(see below)", "one [sic] two", "10 20 30 40",
]


def labelled_lines() -> list[tuple[str, str | None, int, int]]:
    """(line, kind, start, end) with the place of the one value in each line; no kind if it is nobody's data."""
    values = [(kind, value) for kind, listed in VALUES.items() for value in listed] + [(None, value) for value in OTHERS]
    return [
        (sentence.format(value), kind, sentence.index("{}"), sentence.index("{}") + len(value)) for kind, value in values for sentence in SENTENCES
    ]
