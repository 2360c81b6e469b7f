"""Gap-free numbering against a plain sort, whatever the input split."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vialtrack.operators.numbering import number_rows


@settings(max_examples=6, deadline=None)
@given(
    ids=st.lists(st.integers(min_value=-(2**40), max_value=2**40), min_size=1, max_size=300, unique=True),
    input_parts=st.integers(min_value=1, max_value=7),
    parts=st.integers(min_value=1, max_value=9),
)
def test_global_numbering_follows_order(spark, ids, input_parts, parts):
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(input_parts)
    got = {r["id"]: r["row_number"] for r in number_rows(df, ["id"], partitions=parts).collect()}
    assert got == {v: n for n, v in enumerate(sorted(ids), start=1)}


@settings(max_examples=6, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 50), st.one_of(st.none(), st.sampled_from("abc"))),
        min_size=1,
        max_size=200,
        unique=True,
    ),
    parts=st.integers(min_value=1, max_value=6),
)
def test_group_numbering_with_hot_group(spark, rows, parts):
    # Group 0 is made hot by repeating its rows under new order keys.
    hot = [(0, 1000 + i, None) for i in range(150)]
    data = rows + hot
    df = spark.createDataFrame(data, "g int, k int, s string").repartition(3)
    out = number_rows(df, ["k", "s"], group=["g"], name="rank", partitions=parts)
    got = {(r["g"], r["k"], r["s"]): r["rank"] for r in out.collect()}
    expected = {}
    for g in {r[0] for r in data}:
        members = sorted((r for r in data if r[0] == g), key=lambda r: (r[1], r[2] is not None, r[2] or ""))
        for n, r in enumerate(members, start=1):
            expected[r] = n
    assert got == expected


def test_dense_numbers_of_a_table_do_not_depend_on_split(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("id"))
    a = number_rows(base.repartition(1), ["id"], partitions=4)
    b = number_rows(base.repartition(13), ["id"], partitions=11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*a.columns).collect()))


@settings(max_examples=5, deadline=None)
@given(
    quotas=st.lists(st.one_of(st.none(), st.integers(-1, 12), st.just(5000)), min_size=1, max_size=5),
    extra=st.integers(min_value=0, max_value=40),
)
def test_quota_picks_equal_plain_ranking(spark, quotas, extra):
    from vialtrack.operators.matching import quota_picks

    # Made-up candidate rows: request 0 is hot, others small; some specimens
    # have two positions and one has a NULL position.
    rows = []
    for rid, quota in enumerate(quotas):
        n = 300 if rid == 0 else extra
        for i in range(n):
            sid = (i * 37) % 1009
            rows.append((rid, quota, sid, i % 3, None if i % 11 == 0 else f"P{i % 5}"))
    schema = ("request_id long, quota int, specimen_id long, container_id long, position_string string")
    cands = spark.createDataFrame(rows, schema)
    for c, t in (("pnumber", "string"), ("visit_number", "int"), ("date_drawn", "timestamp_ntz"),
                 ("inventory_id", "string"), ("specimen_type", "string"), ("centre", "string"),
                 ("label", "string"), ("top_container_type", "string")):
        cands = cands.withColumn(c, F.lit(None).cast(t))
    got = sorted((r["request_id"], r["pick_rank"], r["specimen_id"]) for r in quota_picks(cands).collect())
    expected = []
    for rid, quota in enumerate(quotas):
        mine = sorted(
            (r for r in rows if r[0] == rid), key=lambda r: (r[2], r[3], r[4] is not None, r[4] or "")
        )
        keep = len(mine) if quota is None else max(0, min(quota, len(mine)))
        expected += [(rid, k + 1, r[2]) for k, r in enumerate(mine[:keep])]
    assert got == sorted(expected)


@pytest.mark.parametrize("width", [1, 7, 100_000])
def test_numbers_by_id_have_no_gaps(spark, width):
    from vialtrack.operators.numbering import number_by_id

    rows = [(i * 13 % 101 - 20, i % 3, g) for i in range(101) for g in ("a", None)]
    df = spark.createDataFrame(rows, "id long, tie int, g string")
    got = number_by_id(df, "id", ties=("tie",), group=("g",), name="n", width=width).collect()
    for g in ("a", None):
        assert [r["n"] for r in sorted((r for r in got if r["g"] == g), key=lambda r: r["id"])] == list(range(1, 102))
    assert sorted(r["row_number"] for r in number_by_id(df, "id", width=width).collect()) == list(range(1, 203))
