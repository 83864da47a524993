import itertools

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowtide.operators import merge
from rowtide.operators.envelopes import cdc_capture
from rowtide.operators.merge import Mode
from tests.helpers import to_multiset, make_df

TABLE = "id int, value int"
CHANGE_SCHEMA = "seq int, op string, before_id int, id int, value int"

values = st.none() | st.integers(0, 3)
keys = st.integers(0, 9)


def apply_changes_sequentially(table, changes, mode):
    """Return the table's rows after applying each change in sequence order."""
    rows = dict(table)
    for _, op, before_id, id, value in sorted(changes, key=lambda change: change[0]):
        if mode is Mode.MIRROR:
            if op in "ud":
                rows.pop(id if before_id is None else before_id, None)
            if op in "cur":
                rows[id] = value
        elif op == "c" or (op == "u" and id in rows):
            rows[id] = value
        elif op == "d":
            rows.pop(id, None)
    return rows.items()


def run_cdc_apply(spark, table, changes, mode):
    target_df = make_df(spark, table, TABLE)
    changes_df = make_df(spark, changes, CHANGE_SCHEMA)
    return merge.cdc_apply(target_df, changes_df, ["id"], "seq", mode)


def generate_op_sequences():
    """Return a table and changes covering every sequence of up to four ops on existing and new keys."""
    op_sequences = [
        ops for size in range(5) for ops in itertools.product("cudrx", repeat=size)
    ]
    table = [(id, -1) for id in range(len(op_sequences))]
    changes = [
        (seq, op, None, id, seq or None)
        for id, ops in enumerate(op_sequences * 2)
        for seq, op in enumerate(ops)
    ]
    return table, changes


@pytest.mark.parametrize("mode", Mode)
def test_cdc_apply_matches_sequential_apply_for_all_short_op_sequences(spark, mode):
    table, changes = generate_op_sequences()
    assert to_multiset(run_cdc_apply(spark, table, changes, mode)) == to_multiset(
        apply_changes_sequentially(table, changes, mode)
    )


@pytest.mark.parametrize("mode", Mode)
@given(
    st.lists(
        st.tuples(st.sampled_from("cuudr"), st.none() | keys, keys, values), min_size=20
    )
)
def test_cdc_apply_matches_sequential_apply_with_key_changes(spark, mode, events):
    table = [(0, 9), (1, 9), (2, 9)]
    changes = [(seq, *event) for seq, event in enumerate(events)]
    assert to_multiset(run_cdc_apply(spark, table, changes, mode)) == to_multiset(
        apply_changes_sequentially(table, changes, mode)
    )


@pytest.mark.parametrize("mode", Mode)
def test_compact_actions_is_idempotent_and_independent_of_batching(spark, mode):
    changes_df = make_df(spark, generate_op_sequences()[1], CHANGE_SCHEMA)

    def compact_where(condition):
        actions_df = merge.changes_to_actions(
            changes_df.filter(condition), ["id"], "seq", mode
        )
        return merge.compact_actions(actions_df, ["id"])

    partials_df = (
        compact_where("seq % 2 = 1")
        .union(compact_where("seq % 2 = 0"))
        .union(compact_where("seq < 2"))
    )
    assert to_multiset(merge.compact_actions(partials_df, ["id"])) == to_multiset(
        compact_where("true")
    )


@given(
    st.dictionaries(keys, values, min_size=4), st.dictionaries(keys, values, min_size=4)
)
def test_applying_captured_changes_reproduces_new_table(spark, old, new):
    before_df = make_df(spark, old.items(), TABLE)
    after_df = make_df(spark, new.items(), TABLE)
    changes_df = cdc_capture(before_df, after_df, ["id"]).selectExpr(
        "0 AS seq", "op", "id", "after.value"
    )
    assert to_multiset(
        merge.cdc_apply(before_df, changes_df, ["id"], "seq")
    ) == to_multiset(new.items())


def test_upsert_update_and_delete_semantics(spark):
    target_df = make_df(spark, [(1, 10), (2, 20)], TABLE)
    source_df = make_df(
        spark, [(2, 21, 1), (2, None, 2), (3, 30, 3)], f"{TABLE}, seq int"
    )
    assert to_multiset(
        merge.cdc_upsert(target_df, source_df, ["id"], "seq")
    ) == to_multiset([(1, 10), (2, None), (3, 30)])
    assert to_multiset(
        merge.cdc_update(target_df, source_df, ["id"], "seq")
    ) == to_multiset([(1, 10), (2, None)])
    assert to_multiset(merge.cdc_delete(target_df, source_df, ["id"])) == to_multiset(
        [(1, 10)]
    )


def test_cdc_apply_supports_composite_keys(spark):
    target_df = make_df(
        spark, [("a", 1, 10), ("b", 1, 20)], "shop string, id int, value int"
    )
    schema = "seq int, op string, before_shop string, before_id int, shop string, id int, value int"
    key_change_df = make_df(spark, [(1, "u", "a", 1, "c", 1, 11)], schema)
    result_df = merge.cdc_apply(target_df, key_change_df, ["shop", "id"], "seq")
    assert to_multiset(result_df) == to_multiset([("b", 1, 20), ("c", 1, 11)])
