"""License notices found by matching texts against marked-up templates.

A template is the notice's wording with ``[[ ... ]]`` around optional parts and
``{{n}}`` for up to n free words, such as a name or a year.  It is compiled into
an automaton over words: each state lists the words that lead on.  A text is
accepted where all mandatory words follow each other exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from tallyhouse.executors import ship_by_value
from tallyhouse.sources.tables import read_table

ship_by_value(__name__)

#: Short phrases that name a license by themselves, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Public wording by label, with optional and replaceable parts marked.  Each begins with a mandatory word.
#: Plain labels name a license in a sentence; notices and texts must be there as a whole.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license [[version]] 2 0",
    "apache-2.0-notice": """
        licensed under the apache license version 2 0 the license you may not use this file except in compliance with
        the license you may obtain a copy of the license at [[http]] [[https]] www apache org licenses license 2 0
        unless required by applicable law or agreed to in writing software distributed under the license is distributed
        on an as is basis without warranties or conditions of any kind either express or implied see the license for the
        specific language governing permissions and limitations under the license""",
    "bsd-2-clause-text": """
        redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met [[1]] redistributions of source code must retain the above copyright notice this
        list of conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the above
        copyright notice this list of conditions and the following disclaimer in the documentation and or other
        materials provided with the distribution this software is provided by {{12}} as is and any express or implied
        warranties including but not limited to the implied warranties of merchantability and fitness for a particular
        purpose are disclaimed in no event shall {{12}} be liable for any direct indirect incidental special exemplary
        or consequential damages including but not limited to procurement of substitute goods or services loss of use
        data or profits or business interruption however caused and on any theory of liability whether in contract
        strict liability or tort including negligence or otherwise arising in any way out of the use of this software
        even if advised of the possibility of such damage""",
    "bsd-3-clause-text": """
        redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met [[1]] redistributions of source code must retain the above copyright notice this
        list of conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the above
        copyright notice this list of conditions and the following disclaimer in the documentation and or other
        materials provided with the distribution [[3]] neither the name of {{12}} nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior written permission
        this software is provided by {{12}} as is and any express or implied warranties including but not limited to
        the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall
        {{12}} be liable for any direct indirect incidental special exemplary or consequential damages including but not
        limited to procurement of substitute goods or services loss of use data or profits or business interruption
        however caused and on any theory of liability whether in contract strict liability or tort including negligence
        or otherwise arising in any way out of the use of this software even if advised of the possibility of such
        damage""",
    "cc-by-notice": "licensed under [[a]] [[the]] creative commons attribution {{2}} international license",
    "cc-by-nc": "licensed under [[a]] [[the]] [[creative commons]] cc by nc [[{{2}}]]",
    "cc-by-sa-notice": "licensed under [[a]] [[the]] creative commons attribution sharealike {{2}} international license",
    "copyright": "copyright [[c]] {{6}} all rights reserved",
    "gpl-2.0-notice": """
        this program is free software you can redistribute it and or modify it under the terms of the gnu general public
        license as published by the free software foundation either version 2 of the license or at your option any later
        version this program is distributed in the hope that it will be useful but without any warranty without even the
        implied warranty of merchantability or fitness for a particular purpose see the gnu general public license for
        more details""",
    "gpl-3.0": """
        under [[the terms of]] the gnu general public license [[as published by the free software foundation]] [[either]]
        version 3""",
    "gpl-3.0-notice": """
        this program is free software you can redistribute it and or modify it under the terms of the gnu general public
        license as published by the free software foundation either version 3 of the license or at your option any later
        version this program is distributed in the hope that it will be useful but without any warranty without even the
        implied warranty of merchantability or fitness for a particular purpose see the gnu general public license for
        more details""",
    "isc-text": """
        permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies the software is
        provided as is and {{6}} disclaims all warranties with regard to this software including all implied warranties of
        merchantability and fitness in no event shall {{6}} be liable for any special direct indirect or consequential
        damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract
        negligence or other tortious action arising out of or in connection with the use or performance of this software""",
    "lgpl-2.1-notice": """
        this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general
        public license as published by the free software foundation either version 2 1 of the license or at your option
        any later version this library is distributed in the hope that it will be useful but without any warranty without
        even the implied warranty of merchantability or fitness for a particular purpose see the gnu lesser general public
        license for more details""",
    "mit": "released under the [[terms of the]] mit license",
    "mit-text": """
        permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
        persons to whom the software is furnished to do so subject to the following conditions the above copyright notice
        and this permission notice [[including the next paragraph]] shall be included in all copies or substantial
        portions of the software the software is provided as is without warranty of any kind express or implied including
        but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no
        event shall {{6}} be liable for any claim damages or other liability whether in an action of contract tort or
        otherwise arising from out of or in connection with the software or the use or other dealings in the software""",
    "mpl-2.0-notice": """
        this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not
        distributed with this file you can obtain one at [[http]] [[https]] [[www]] mozilla org mpl 2 0""",
}

#: In lower-cased UTF-8, letters, digits and bytes of other scripts are parts of words; the rest separates.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def compile_template(template: str) -> tuple[list[dict[bytes | None, set[int]]], list[set[int]]]:
    """The template's automaton: word moves per state (None: any word) and moves without a word.

    State 0 starts, the last one accepts.
    """
    moves: list[dict[bytes | None, set[int]]] = [{}]
    skips: list[set[int]] = [set()]
    opened: list[int] = []

    def step(word: bytes | None) -> None:
        moves[-1].setdefault(word, set()).add(len(moves))
        moves.append({})
        skips.append(set())

    for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|\w+", template):
        if part == "[[":
            opened.append(len(moves) - 1)
        elif part == "]]":
            skips[opened.pop()].add(len(moves) - 1)
        elif part.startswith("{{"):
            start = len(moves) - 1
            for _ in range(int(part[2:-2])):
                step(None)
            for state in range(start, len(moves) - 1):
                skips[state].add(len(moves) - 1)
        else:
            step(part.encode())
    return moves, skips


def _closed(states: set[int], skips: list[set[int]]) -> set[int]:
    """The states with all that can be reached without a word."""
    reached, waiting = set(states), list(states)
    while waiting:
        for state in skips[waiting.pop()] - reached:
            reached.add(state)
            waiting.append(state)
    return reached


def accepts(automaton: tuple[list[dict[bytes | None, set[int]]], list[set[int]]], words: list[bytes], start: int) -> bool:
    """Whether the template's wording begins at this word.  Every word leads to later states, so this ends."""
    moves, skips = automaton
    states = _closed({0}, skips)
    while states and start < len(words) and len(moves) - 1 not in states:
        after = {to for state in states for key in (words[start], None) for to in moves[state].get(key, ())}
        states = _closed(after, skips)
        start += 1
    return len(moves) - 1 in states


_AUTOMATA = {label: compile_template(template) for label, template in TEMPLATES.items()}
#: The words before each template's first marked part, by which its possible starts are found.
_OPENINGS = {label: " ".join(re.split(r"\[\[|\{\{", template)[0].split()).encode() for label, template in TEMPLATES.items()}


def _places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """Where a phrase stands in a text of words with a space on either side of each, as word numbers."""
    needle, word, counted = b" " + phrase + b" ", 0, 0
    at = joined.find(needle)
    while at >= 0:
        word += joined.count(b" ", counted, at)
        counted = at
        yield word
        at = joined.find(needle, at + 1)


def scan_text(text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Word count, phrase places, first and last of them, phrase labels, all labels, and score of one text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    joined = b" " + b" ".join(words) + b" "
    found = {label: list(_places(joined, phrase.encode())) for phrase, label in PHRASES.items()}
    places = [at for starts in found.values() for at in starts]
    base = {label for label, starts in found.items() if starts}
    labels = base | {
        label
        for label, automaton in _AUTOMATA.items()
        if any(accepts(automaton, words, at) for at in _places(joined, _OPENINGS[label]))
    }
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(labels)),
        1.0 if labels - base else 0.5 if base else 0.0,
    )


_FOUND = (
    StructType()
    .add("n_words", LongType())
    .add("n_base", LongType())
    .add("first_word", LongType())
    .add("last_word", LongType())
    .add("base_labels", StringType())
    .add("labels", StringType())
    .add("score", DoubleType())
)


@F.pandas_udf(_FOUND)
def _scanned(texts: pd.Series) -> pd.DataFrame:
    rows = pd.DataFrame(
        [scan_text(text) for text in texts],
        columns=_FOUND.names,
    )
    return rows.astype({"first_word": "Int64", "last_word": "Int64"})


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels per row of (doc_id, text), with the places of the short phrases.

    The score is 1 where a template is accepted, 0.5 where only short phrases
    occur and 0 elsewhere.  NULL and empty texts have no words and no labels.
    """
    return docs.select("doc_id", _scanned("text").alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
