"""Tests that check conversation repair against an exhaustive search. All turns are synthetic."""

import re
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import pytest

from moodtape.llm import jobs
from moodtape.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from moodtape.llm.edit_search import EditCosts
from moodtape.session import setting
from tests.builders import create_df
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

CHEAP_INSERTIONS = EditCosts(rerole=3, delete=4, insert=1, truncated=2)
MANY_TIES = EditCosts(rerole=1, delete=1, insert=1, truncated=0)


def classify_fault(role, text, previous_messages):
    stripped = (text or "").strip(" \t\n\v\f\r")
    if not stripped:
        return "blank"
    return (
        "duplicate"
        if (role, text) in previous_messages
        else None if stripped[-1] in ".!?" else "truncated"
    )


def enumerate_repairs(turns, costs, cost=0, edit_script="", messages=()):
    """Yield every edit script that produces a valid conversation, with up to three consecutive insertions (six total)."""
    role_initials = "".join((role or "?")[0] for role, _ in messages)
    if not re.fullmatch("s?(ua)*u?", role_initials):
        return
    if not turns and re.fullmatch("(s?(ua)+)?", role_initials):
        yield cost, edit_script, messages
    for new_role in (
        ("user", "assistant")
        if not edit_script.endswith("III") and edit_script.count("I") < 6
        else ()
    ):
        yield from enumerate_repairs(
            turns,
            costs,
            cost + costs.insert,
            edit_script + "I",
            (*messages, (new_role, "")),
        )
    if turns:
        (role, text, fault), *rest = turns
        yield from enumerate_repairs(
            rest, costs, cost + costs.delete, edit_script + "D", messages
        )
        if fault not in ("blank", "duplicate"):
            cost += costs.truncated * (fault == "truncated")
            yield from enumerate_repairs(
                rest, costs, cost, edit_script + "K", (*messages, (role, text))
            )
            for new_role in ("user", "assistant"):
                yield from enumerate_repairs(
                    rest,
                    costs,
                    cost + costs.rerole,
                    edit_script + "R",
                    (*messages, (new_role, text)),
                )


def expected_report(rows, costs=EditCosts()):
    report = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (row[1:] for row in rows if row[0] == conv_id),
            key=lambda row: [(x is not None, x) for x in row],
        )
        messages = [row[1:] for row in turns]
        faults = [
            classify_fault(*message, messages[:i]) for i, message in enumerate(messages)
        ]
        turn_numbers = {row[0] for row in turns} - {None}
        cost, edit_script, repaired = min(
            enumerate_repairs(
                [(*message, fault) for message, fault in zip(messages, faults)], costs
            )
        )
        report.append(
            (
                conv_id,
                (
                    max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                    if turn_numbers
                    else 0
                ),
                *map(faults.count, ("blank", "duplicate", "truncated")),
                sum(
                    a + b not in ("su", "ua", "au")
                    for a, b in pairwise((role or "?")[0] for role, _ in messages)
                ),
                cost,
                edit_script,
                sha256(
                    "\n".join(f"{role}:{text}" for role, text in repaired).encode()
                ).hexdigest(),
            )
        )
    return report


def small_conversations():
    """Generate every sequence of up to three roles, plus random ones with faults, nulls and duplicate turn numbers."""
    rng = Random(5)
    roles = ["system", "user", "assistant", "tool"]
    role_sequences = [
        seq for length in (1, 2, 3) for seq in product(roles, repeat=length)
    ]
    rows = [
        (-1 - n, turn, role, f"Line {turn}.")
        for n, seq in enumerate(role_sequences)
        for turn, role in enumerate(seq)
    ]
    texts = [
        "Yes.",
        "No! \n",
        "Why?",
        "Fine.",
        "cut off",
        "ends in a no-break space.\u00a0",
        " \t",
        "",
        None,
    ]
    for conv_id in [None, 2**62 + 1, 2**62 + 2, *range(80)]:
        for _ in range(rng.randint(1, 5)):
            turn = rng.choice([None, 2**62 + 1, 2**62 + 4, *range(8)])
            rows.append(
                (
                    conv_id,
                    turn,
                    rng.choice([*roles, *roles, "usher", "User", "", None]),
                    rng.choice(texts),
                )
            )
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    ("costs", "hold_bytes"),
    [(EditCosts(), 1 << 20), (EditCosts(), 0), (CHEAP_INSERTIONS, 400), (MANY_TIES, 0)],
)
def test_repairs_minimize_cost_and_break_ties_lexicographically_with_or_without_spill(
    spark, costs, hold_bytes
):
    rows = small_conversations()
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        edits_df = repair_conversations(
            with_conflicting_columns(create_df(spark, TURN_SCHEMA, rows)),
            costs,
            hold_bytes,
        )
        assert_rows(repair_report(edits_df), expected_report(rows, costs))


def test_edits_record_operation_for_each_turn(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "tool", "Hi?"),
        (1, 1, "tool", "Hi?"),
        (1, 4, "user", "Well"),
    ]
    edits_df = repair_conversations(
        create_df(spark, TURN_SCHEMA, rows), CHEAP_INSERTIONS
    )
    assert [row[2:] for row in collect_rows(edits_df)] == [
        ("Keep", 0, "system", None, "system", "Be brief.", 0),
        ("Delete", 1, "tool", None, None, "Hi?", 4),
        ("Delete", 1, "tool", "duplicate", None, "Hi?", 4),
        ("Keep", 4, "user", "truncated", "user", "Well", 2),
        ("Insert", None, None, None, "assistant", "", 1),
    ]
    assert [row[2:] for row in collect_rows(repaired_turns(edits_df))] == [
        ("system", "Be brief."),
        ("user", "Well"),
        ("assistant", ""),
    ]


def test_first_edit_of_spilled_conversation_depends_on_last_turn(spark, no_broadcasts):
    turns_df = spark.range(40_001).selectExpr(
        "id % 2 as conv_id", "id as turn", "'tool' as role", "id || '.' as text"
    )
    report_df = repair_report(repair_conversations(turns_df, hold_bytes=100_000))
    assert collect_rows(report_df, "conv_id", "cost", "audit") == [
        (0, 20_002, "D" + "R" * 20_000),
        (1, 20_000, "R" * 20_000),
    ]


def test_very_long_texts_are_compared_in_full(spark):
    long_text = "word " * 1_000_000
    rows = [
        (1, 0, "user", long_text + "a."),
        (1, 1, "user", long_text + "b."),
        (1, 2, "user", long_text + "a."),
    ]
    assert_rows(
        repair_report(repair_conversations(create_df(spark, TURN_SCHEMA, rows))),
        expected_report(rows),
    )


def test_handles_string_ids_and_empty_input(spark):
    turns_df = create_df(
        spark,
        "conv_id string, turn int, role string, text string",
        [("a", 3, "user", "Hello.")],
    )
    assert collect_rows(repair_conversations(turns_df), "conv_id", "turn", "edit") == [
        ("a", 3, "Delete")
    ]
    assert repair_report(repair_conversations(turns_df.limit(0))).isEmpty()


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)


def test_repair_is_idempotent(spark, sample_dir):
    repaired_df = jobs.repaired_conversations(spark, sample_dir).withColumnRenamed(
        "step", "turn"
    )
    assert collect_rows(
        repair_conversations(repaired_df).select("edit", "cost").distinct()
    ) == [("Keep", 0)]
