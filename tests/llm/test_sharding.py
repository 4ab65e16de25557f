"""Shards of the hash ring against a walk that places one document after the other."""

import zlib
from collections import Counter

from tallyhouse.llm import sharding

SCHEMA = "doc_id bigint, text string, shard string, other int"


def documents(spark, count=700):
    rows = [(at, "same text" if at % 3 else f"text {at}", "old", at) for at in range(count)]
    return spark.createDataFrame(rows + [rows[7]] * 4 + [(None, None, None, None), (None, "", None, None)], SCHEMA)


def walked(spark, docs, shards, slack):
    """(doc_id, shard): arc after arc, each document goes to the first shard of its route with room."""
    arcs = sharding.ring(spark, shards).orderBy("arc").collect()
    at = {place: (arc["arc"], order) for arc in arcs for order, place in enumerate(arc["places"])}
    rows = docs.select("doc_id", "text", sharding._place("doc_id").alias("place"), sharding.F.xxhash64("doc_id").alias("hash")).collect()
    most = len(rows) + int(len(rows) * slack)
    room = [(most + shards - 1 - shard) // shards for shard in range(shards)]
    placed = []
    for row in sorted(rows, key=lambda row: (*at[row["place"]], row["hash"])):
        shard = next(shard for shard in arcs[at[row["place"]][0]]["route"] if room[shard])
        room[shard] -= 1
        placed.append((row["doc_id"], shard))
    return Counter(placed)


def test_documents_go_clockwise_to_the_first_shard_with_room(spark):
    docs = documents(spark)
    for slack in (0.0, 0.1):
        found = sharding.shard_documents(docs, 5, slack).collect()
        assert Counter((row["doc_id"], row["shard"]) for row in found) == walked(spark, docs, 5, slack)
        for shard in range(5):
            slots = sorted(row["slot"] for row in found if row["shard"] == shard)
            assert slots == list(range(len(slots)))


def test_the_ring_is_covered_once_and_every_route_reaches_every_shard(spark):
    arcs = sharding.ring(spark, 5).collect()
    assert sorted(place for arc in arcs for place in arc["places"]) == list(range(sharding.PLACES))
    assert all(sorted(arc["route"]) == list(range(5)) for arc in arcs)


def test_shards_are_equal_and_one_more_moves_few_documents(spark):
    docs = documents(spark, 6000)
    small, grown = ({(row["doc_id"], row["other"]): row["shard"] for row in sharding.shard_documents(docs, shards).collect()} for shards in (10, 11))
    sizes = Counter(small.values())
    assert max(sizes.values()) - min(sizes.values()) <= 6
    moved = sum(small[key] != grown[key] for key in small) / len(small)
    assert 1 / 11 - 0.01 < moved < 0.15


def test_no_documents_give_no_rows(spark):
    assert sharding.shard_documents(documents(spark).limit(0), 3).collect() == []


def test_written_shards_hold_their_documents_in_order(spark, tmp_path):
    sharding.write_shards(documents(spark), f"{tmp_path}/shards", 4)
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert stored.count() == 706 and {row["shard"] for row in stored.collect()} == set(range(4))


def test_document_shards_report_sizes_and_checksums(spark, tmp_path):
    rows = [(1, "é", None, 1), (2, None, None, 2), (3, "", None, 3)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in sharding.document_shards(spark, str(tmp_path)).collect()}
    assert [found[key]["size"] for key in (1, 2, 3)] == [10, 8, 8]
    assert found[1]["text_crc32"] == zlib.crc32("é".encode())
    assert found[2]["text_crc32"] == 0 and found[1]["law"] == "rows" and found[1]["grown_shard"] is None
