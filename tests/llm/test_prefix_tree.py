"""The prefix tree of conversations against a plain dictionary of all openings. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from tripyard.llm.prefix_tree import conversation_turns, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth long, key string"


def all_openings(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(ts, key=lambda t: t[:3])) for c, ts in turns.items()}
    members, children = defaultdict(list), defaultdict(int)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
    for opening in members:
        if opening:
            children[opening[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for opening, convs in members.items():
        for d in range(len(opening) + 1):
            leaves[opening[:d]] += children[opening] == 0
            saved[opening[:d]] += (len(convs) - 1) * len(opening[-1][1].encode()) if opening else 0
    return {
        (
            min(convs), len(o), min(members[o[:-1]]) if o else None, len(convs), children[o], leaves[o], saved[o],
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(o)).encode()).hexdigest(),
        )
        for o, convs in members.items()
    }


@pytest.fixture
def small_blocks(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    yield
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_equals_plain_version_across_blocks_and_partitions(spark, small_blocks):
    rng = random.Random(3)
    rows = []
    for conv_id in range(160):
        for turn in range(rng.choice([1, 2, 3, 5])):
            rows.append((conv_id, turn, "user" if turn % 2 == 0 else None, rng.choice(["yes", "no", "é", None]), 1, "x"))
    rows += [(1000 + k, turn, "user", "same", 1, "x") for k in range(40) for turn in (None, 1, 1)]
    rows += [(2000, turn, "user", f"turn {turn}", 1, "x") for turn in range(300)] + [(None, 0, "user", "lost", 1, "x")]
    got = [tuple(r) for r in prefix_tree(conversation_turns(spark.createDataFrame(rows, SCHEMA))).collect()]
    assert len(got) == len(set(got))
    assert set(got) == all_openings(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    empty = spark.createDataFrame([(3, []), (1, None)], "conv_id long, turns array<struct<key: string, n_bytes: long>>")
    ends = hashlib.sha256(b"1,3").hexdigest()
    assert [tuple(r) for r in prefix_tree(empty).collect()] == [(1, 0, None, 2, 0, 1, 0, ends)]


def test_no_conversations_give_no_nodes(spark):
    assert prefix_tree(conversation_turns(spark.createDataFrame([], SCHEMA))).collect() == []


def test_role_and_text_are_kept_apart(spark):
    rows = [(1, 0, "a", "b c", 1, "x"), (2, 0, "a b", "c", 1, "x"), (3, 0, "a\nb", "c", 1, "x"), (4, 0, "a", "b\nc", 1, "x")]
    root = prefix_tree(conversation_turns(spark.createDataFrame(rows, SCHEMA))).where("depth = 0").first()
    assert root["n_children"] == 4
