import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from liftledger.llm import queries
from liftledger.llm.mixing import (
    SourceWeights,
    interleave,
    slots_per_period,
    compute_tempered_weights,
)
from tests.llm.corpus import make_documents_df
from tests.support import get_executed_plan, rows


def make_source_documents(spark, **sizes):
    return make_documents_df(
        spark, [{"source": name} for name, size in sizes.items() for _ in range(size)]
    )


def earliest_deadline_first(weights, num_slots):
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    slot_counts = Counter()
    for slot in range(num_slots):
        eligible = [
            name
            for name in sorted(shares)
            if math.floor(slot_counts[name] / shares[name]) <= slot
        ]
        next_source = min(
            eligible, key=lambda name: math.ceil((slot_counts[name] + 1) / shares[name])
        )
        slot_counts[next_source] += 1
        yield next_source


def compute_max_lag(mix):
    """Return the maximum deviation, in blocks, of any source from its target share at any point in the schedule."""
    shares = {row.source: row.weight for row in mix}
    slot_counts = Counter()
    max_lag = 0
    for elapsed_slots, source in enumerate(
        {row.slot: row.source for row in mix}.values(), 1
    ):
        slot_counts[source] += 1
        max_lag = max(
            max_lag,
            *(
                abs(slot_counts[name] - share * elapsed_slots)
                for name, share in shares.items()
            ),
        )
    return max_lag


# In the second case, sorting by deadline without release times would let the highest-weight source run far ahead.
@pytest.mark.parametrize(
    ("weights", "block_size"),
    [({"a": 5, "b": 3, "c": 2}, 4), ({"a": 60, **dict.fromkeys("bcdefghijkl", 1)}, 1)],
)
def test_schedule_is_earliest_deadline_first(spark, weights, block_size, no_broadcasts):
    docs_df = make_source_documents(
        spark,
        **{
            name: (3 * weight + ord(name) % 3) * block_size
            for name, weight in weights.items()
        },
    )
    scheduled = (
        interleave(docs_df, SourceWeights(weights), block_size=block_size)
        .orderBy("position")
        .collect()
    )
    mix = [row for row in scheduled if row.in_mix]
    expected = list(earliest_deadline_first(weights, scheduled[-1].slot + 2))
    assert (
        len({row.position for row in scheduled})
        == len({row.doc_id for row in scheduled})
        == docs_df.count()
    )
    assert all(
        row.source == expected[row.slot] and row.release <= row.slot < row.deadline
        for row in scheduled
    )
    assert [row.position for row in mix] == list(range(len(mix)))
    assert expected[mix[-1].slot + 1] not in {
        row.source for row in scheduled[len(mix) :]
    }
    assert compute_max_lag(mix) < 1


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_source_documents(spark, a=300, b=40)
    weights = SourceWeights({"a": 0.7, "b": 0.3})
    baseline = rows(interleave(docs_df, weights))
    assert (
        baseline
        == rows(interleave(docs_df.repartition(5), weights))
        != rows(interleave(docs_df, weights, seed=1))
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    records = [(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "unnamed"), (4, "muted")]
    docs_df = make_documents_df(
        spark, [{"doc_id": doc_id, "source": source} for doc_id, source in records]
    )
    colliding_cols = {
        name: lit(name)
        for name in ("row", "stream", "slice", "turns", "number", "slot")
    }
    scheduled = interleave(
        docs_df.withColumns(colliding_cols),
        SourceWeights({"a": 3, "absent": 5, "muted": 0}, others=2),
    ).collect()
    assert sorted(row.slot for row in scheduled if row.in_mix) == [0, 1, 2, 3, 4]
    assert [
        (row.source, row.slot, row.weight) for row in scheduled if not row.in_mix
    ] == [("muted", None, None)]
    assert {(row.row, row.turns, row.number) for row in scheduled} == {
        ("row", "turns", "number")
    }


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    assert interleave(empty_df, compute_tempered_weights(empty_df)).collect() == []


def test_tempering_downweights_large_sources_and_keeps_small_weights_distinct(spark):
    weights = dict(
        compute_tempered_weights(
            make_source_documents(spark, large=3_200, middle=600, small=199, tiny=1)
        ).collect()
    )
    assert weights == {
        "large": math.ceil(math.sqrt(3_200 * 4_000 / 4)),
        "middle": 600,
        "small": 199,
        "tiny": 1,
    }


def test_many_small_sources_are_scheduled_individually(spark):
    small_sources = {f"small{number}": 4 for number in range(300)}
    docs_df = make_source_documents(spark, hot=600, **small_sources)
    weights = {"hot": 60, **small_sources}
    mix = (
        interleave(docs_df, compute_tempered_weights(docs_df))
        .where("in_mix")
        .orderBy("position")
        .collect()
    )
    assert {row.source: row.weight for row in mix} == {
        name: weight / 1_260 for name, weight in weights.items()
    }
    assert [row.source for row in mix] == list(earliest_deadline_first(weights, 1_261))
    assert compute_max_lag(mix) < 1


def test_null_source_has_its_own_tempered_weight(spark):
    docs_df = make_documents_df(
        spark, [{"source": name} for name in (None, "", "1", "1")]
    )
    mix = (
        interleave(docs_df, compute_tempered_weights(docs_df))
        .where("in_mix")
        .orderBy("position")
        .collect()
    )
    assert [(row.source, row.weight) for row in mix] == [
        ("1", 0.5),
        ("", 0.25),
        ("1", 0.5),
        (None, 0.25),
    ]


def test_large_weights_are_not_rounded(spark):
    sizes = {"a": 10_001, "b": 10_000, "c": 9_998, "d": 2}
    docs_df = make_source_documents(spark, **sizes)
    mix = (
        interleave(docs_df, compute_tempered_weights(docs_df, exponent=1))
        .where("in_mix")
        .orderBy("position")
        .collect()
    )
    assert {row.source: row.weight for row in mix} == {
        name: size / 30_001 for name, size in sizes.items()
    }
    assert [row.source for row in mix] == list(earliest_deadline_first(sizes, 30_001))
    assert compute_max_lag(mix) < 1


def test_weights_are_scaled_to_integer_slot_counts():
    assert slots_per_period([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert slots_per_period([1 / 3, 2 / 3]) == [1, 2]
    slot_counts = slots_per_period(weights := [1, 1e-9 * math.pi, math.e])
    assert [count / slot_counts[0] for count in slot_counts] == pytest.approx(
        weights, abs=1e-14
    )
    with pytest.raises(ValueError, match="negative"):
        SourceWeights({"a": -1})


def test_query_uses_native_operators_and_has_bounded_lag(spark, medium_folder):
    schedule_df = queries.mixing_schedule(spark, medium_folder)
    assert not any(
        operator in get_executed_plan(schedule_df)
        for operator in ("Python", "Arrow", "SinglePartition", "ExistingRDD")
    )
    mix = schedule_df.where("in_mix").orderBy("position").collect()
    assert len(mix) > 900
    assert compute_max_lag(mix) < 1
