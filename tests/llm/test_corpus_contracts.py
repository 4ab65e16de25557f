"""Corpus-wide operators against brute force, on small tables made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import decontamination, fixity, html_text, line_dedup, mixing, near_duplicates, quality_rules

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, node string, start int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, sentences: int = 12) -> str:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))
    return " ".join(" ".join(word() for _ in range(rng.randint(6, 12))).capitalize() + "." for _ in range(sentences))


def table(spark, texts, sources=("a", "b", None)):
    """Documents with extra columns whose names the operators also use."""
    rows = [(at, text, "en", sources[at % len(sources)], None if text is None else len(text), "node", 3) for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text, lower=True):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    width = min(5, len(words))
    return {tuple(words[at : at + width]) for at in range(len(words) - width + 1)} if words else set()


def runs(text, width):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[at : at + width]) for at in range(len(words) - width + 1)}


def near_copies(base: str, count: int, changes: int, seed: int) -> list[str]:
    rng, copies = random.Random(seed), []
    for _ in range(count):
        words = base.split()
        for _ in range(changes):
            words[rng.randrange(len(words))] = f"changed{rng.randrange(10**6)}"
        copies.append(" ".join(words))
    return copies


def test_near_duplicates_equal_brute_force(spark):
    texts = [None, "", " \n", "two words", "Two  WORDS", "a b c d e", prose(1), prose(1), prose(2)]
    for seed in range(3, 15):
        texts += near_copies(prose(seed), 8, 2 + seed % 4, seed)
    texts += near_copies(prose(99, 300), 3, 40, 99)
    sets = [shingles(text) for text in texts]
    component = list(range(len(texts)))
    for one in range(len(texts)):
        for other in range(one):
            if sets[one] and 100 * len(sets[one] & sets[other]) >= 75 * len(sets[one] | sets[other]):
                old, new = max(component[one], component[other]), min(component[one], component[other])
                component = [new if c == old else c for c in component]
    found = {r["doc_id"]: r for r in near_duplicates.duplicate_components(table(spark, texts)).collect()}
    assert [found[at]["component_id"] for at in range(len(texts))] == component
    assert [found[at]["n_shingles"] for at in range(len(texts))] == [len(s) for s in sets]
    kept = near_duplicates.one_of_each(table(spark, texts))
    assert {r["doc_id"] for r in kept.collect()} == set(component) and kept.columns == table(spark, texts).columns


def test_near_copies_within_a_family_of_letters_are_linked(spark):
    """All letters are 71 per cent alike; letters 2n and 2n + 1 share more, up to 78 per cent, for n < 100."""
    words = lambda name, count: " ".join(f"{name}x{at}" for at in range(count))
    form = words("form", 104)
    texts = [f"{form} {words(f'pair{at // 2}' if at < 200 else f'one{at}', 5)} {words(f'own{at}', 15)}" for at in range(600)]
    found = near_duplicates.duplicate_components(table(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {at: at - at % 2 if at < 200 else at for at in range(600)}


def test_strays_near_a_large_family_are_told_apart(spark):
    """One family of near copies; five more texts share 70 per cent with it, two of these 80 with each other."""
    words = lambda name, count: " ".join(f"{name}x{at}" for at in range(count))
    form = words("form", 104)
    texts = [f"{form} {words('kin', 18)} own{at}" for at in range(400)]
    texts += [f"{form} {words(f'stray{min(at, 3)}', 14)} {words(f'last{at}', 8)}" for at in range(5)]
    found = near_duplicates.duplicate_components(table(spark, texts)).collect()
    sets = [shingles(text) for text in texts[399:]]
    linked = lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    assert linked(4, 5) and not any(linked(a, b) for a in range(4) for b in range(a + 1, 6))
    assert {r["doc_id"]: r["component_id"] for r in found} == dict.fromkeys(range(400), 0) | {400: 400, 401: 401, 402: 402, 403: 403, 404: 403}


def test_benchmark_items_equal_brute_force(spark):
    items = [prose(at, 3) for at in range(20)] + ["three word item", None, "", prose(5, 3)]
    texts = [prose(100 + at, 30) for at in range(30)] + [None, "", "Three word ITEM", "three word item here"]
    for at in range(12):
        words = items[at].upper().split()
        cut = words[: len(words) - at]  # from whole items to parts that are too small
        texts.append(prose(200 + at, 40) + "\n" + "  ".join(cut) + " " + prose(300 + at, 5))
    held = {
        (doc, item)
        for doc, text in enumerate(texts)
        for item, wanted in enumerate(map(shingles, items))
        if wanted and len(wanted & runs(text, len(min(wanted)))) >= 0.75 * len(wanted)
    }
    assert {(32, 20), (33, 20)} <= held  # three words, alone and inside a longer text
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = table(spark, texts)
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated_documents(docs, benchmark).collect()} == held
    clean = decontamination.without_benchmark_items(docs, benchmark)
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {doc for doc, _ in held}


def test_repeated_passages_go_and_the_rest_stays(spark):
    passage = prose(7, 8)
    own = [prose(20 + at, 10) for at in range(6)]
    texts = [own[0] + "\n" + passage + "\n" + own[1], own[2] + "\n" + passage + "\n" + own[3], own[4] + " " + passage + " " + own[5]]
    texts += [None, "", "Short.", "Short.", passage]
    docs = table(spark, texts)
    found = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found[0]["text"] == texts[0]
    assert found[1]["text"] == own[2] + "\n" + own[3] and found[1]["n_chars"] == len(found[1]["text"])
    assert found[2]["text"] == own[4] + " " + own[5]
    assert [found[at]["text"] for at in range(3, 8)] == [None, "", "Short.", "Short.", ""]


def test_passages_within_a_sentence_go_and_short_phrases_stay(spark):
    plain = lambda seed, sentences: prose(seed, sentences).replace(".", "").lower()
    passage, phrase = plain(7, 12), "in the end none of them had seen an open question then"
    texts = [f"{plain(at, 6)} {phrase} {plain(at + 50, 6)}" for at in range(20, 26)]
    texts = [text.replace(phrase, passage) if at < 2 else text for at, text in enumerate(texts)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert found[0] == texts[0] and [found[at] for at in range(2, 6)] == texts[2:]
    middle = " ".join(passage.split()[12:-12])
    assert middle in texts[1] and middle not in found[1]


def test_repeated_lists_of_short_lines_go(spark):
    entries = "\n".join(prose(at, 1).split()[0] for at in range(600, 660))
    texts = [f"{prose(at)}\n{entries}\n{prose(at + 50)}" for at in (30, 31)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert found == {0: texts[0], 1: f"{prose(31)}\n{prose(81)}"}


def test_a_short_menu_of_whole_lines_goes(spark):
    menu = "Home\nShop\nHelp\nAbout\n"
    texts = [f"{prose(at)}\n{menu}{prose(at + 50)}" for at in (30, 31)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert found[0] == texts[0] and found[1] == f"{prose(31)}\n{prose(81)}"


def test_long_notices_go_and_paragraphs_of_near_copies_stay(spark):
    notice, paragraphs = prose(1, 7), [prose(at, 7) for at in range(2, 6)]
    assert len(notice) > 300
    pages = [f"{prose(100 + at)}\n{notice}\n{prose(200 + at)}" for at in range(30)]
    copies = ["\n".join([*paragraphs, f"copy number {at}"]) for at in range(30)]
    docs = table(spark, pages + copies, sources=("a",))
    found = {r["doc_id"]: r["text"] for r in quality_rules.keep_good_documents(docs).collect()}
    assert found == {at: text.replace(notice + "\n", "") for at, text in enumerate(pages + copies)}


def test_common_lines_of_a_host_are_removed(spark):
    menu = "Home About Contact Imprint"
    texts = [prose(at) + "\n" + menu for at in range(30)] + ["\n".join([menu] * 9)] + [prose(500)] * 40
    docs = table(spark, texts, sources=("host",))
    found = {r["doc_id"]: r["text"] for r in quality_rules.keep_good_documents(docs).collect()}
    assert found == {at: prose(at) for at in range(30)} | {at: prose(500) for at in range(31, 71)}


def test_mix_meets_its_targets(spark):
    texts = [None, ""] + [prose(at, 1 + at % 9) for at in range(900)]
    docs = table(spark, texts, sources=("a", "b", "c", "c", "c", None))
    rows = mixing.with_copies(docs.select("doc_id", "source", "text")).collect()
    assert len(rows) == len(texts) and {r["copies"] for r in rows} <= {0, 1, 2}
    sizes, taken, target = {}, {}, {}
    for row in rows:
        sizes[row["source"]] = sizes.get(row["source"], 0) + row["size"]
        taken[row["source"]] = taken.get(row["source"], 0) + row["size"] * row["copies"]
        target[row["source"]] = row["target"]
    level = dict(zip(["a", "b", "c", None], [3, 1, 2, 3]))
    expected, full = {}, set()
    while True:  # share out, fix what is full, share the rest again
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        weight = sum(level[s] for s in sizes if s not in full)
        expected = {s: 2 * sizes[s] if s in full else rest * level[s] / weight for s in sizes}
        over = {s for s in sizes if s not in full and expected[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) < 100 for s in sizes)
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == sum(r["copies"] for r in rows) and mixed.columns == [*docs.columns, "copy"]


def test_audit_finds_each_damaged_record(spark):
    rows = [(f"archive{at % 3}", at * 3_000_000, f"record {at}") for at in range(60)] + [("archive0", None, None)]
    records = spark.createDataFrame(rows + rows[:5], "archive string, offset bigint, record string")
    changed = [(a, o, "?" if at == 4 else r) for at, (a, o, r) in enumerate(rows) if at != 9] + [("archive1", 7, "new")]
    replica = spark.createDataFrame(changed, records.schema)
    found = {(r["archive"], r["offset"], r["state"]) for r in fixity.damaged_records(records, replica).collect()}
    assert found == {("archive1", 12_000_000, "changed"), ("archive0", 27_000_000, "missing"), ("archive1", 7, "extra")}
    assert fixity.damaged_records(records, records).isEmpty()


def test_empty_tables_give_empty_results(spark):
    docs, items = table(spark, [""]).where("false"), spark.createDataFrame([], "item_id bigint, text string")
    for result in (
        near_duplicates.one_of_each(docs),
        line_dedup.remove_repeated_lines(docs),
        quality_rules.keep_good_documents(docs),
        decontamination.without_benchmark_items(docs, items),
        mixing.mix_sources(docs),
    ):
        assert result.isEmpty()


def test_repeated_rows_and_ids_are_judged_alike(spark):
    docs = table(spark, [prose(1), prose(2), None]).withColumn("doc_id", F.lit(None).cast("bigint"))
    docs = docs.unionByName(docs)
    assert near_duplicates.one_of_each(docs).count() == 6
    assert line_dedup.remove_repeated_lines(docs).count() == 6
    assert quality_rules.keep_good_documents(docs).count() == 4


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("<p>One<p>Two<br>lines<div>block</div>tail", "One\n\nTwo\nlines\n\nblock\ntail"),
        ("<head><title>t</title><body>a<script>x</script><span hidden>y</span><b style='display: none'>z</b> b", "a b"),
        ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>", "- a\n- b\n\n  1. c\n  2. d"),
        ("<table><tr><td>a<td>bbb<tr><td>cccc<td>d</table>", "a     bbb\ncccc  d"),
        ("<table><form><tr><td>a<td>b</form><tbody><tr><td>ccc<td>d</table>", "a    b\nccc  d"),
        ("<div><tr><td>a<td>b<tr><td>c</div>d", "a  b\nc\nd"),
        ("<head><title>t</title><style>s</style><p>seen</p>too", "seen\n\ntoo"),
        ("<head><title>t</title>\n<noscript><p>x</p></noscript>\nseen <b>too</b>", "seen too"),
        ("<table><tr><td colspan=2>wide<td>z<tr><td>aaa<td>b<td>c</table>", "wide    z\naaa  b  c"),
        ("<table><tr><td colspan=2>wider head<td>z<tr><td>a<td>b<td>c</table>", "wider head  z\na  b        c"),
        ("<table><tr><td colspan=3>a<td colspan=3>b<tr><td colspan=3>ccc<td colspan=3>d</table>", "a    b\nccc  d"),
        ("<table><tr><td rowspan=2>r<td>1<tr><td>2<tr><td>s<td>3</table>", "r  1\n   2\ns  3"),
        ("<p style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</p>after", "yes\n\nafter"),
        ("<div style='display:none'>no <b style='visibility: visible'>no</b></div>after", "after"),
        ("<select><option>one<option>two</select><textarea>as\n typed</textarea>", "one\ntwo\nas\n typed"),
        ("<svg><title>x</title><text>label</text><text>other</text></svg>", "label\nother"),
        ("<pre>x\n  y</pre>&lt;&eacute;", "x\n  y\n\n<é"),
        ("<div>" * 50_000 + "deep", "deep"),
    ],
)
def test_pages_are_laid_out(html, text):
    assert html_text.page_text(html) == text
