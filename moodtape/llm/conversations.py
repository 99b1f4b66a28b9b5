"""Repair the structure of conversations stored as one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.

Turns are partitioned by conversation, sorted and streamed through ``edit_search``, with search state carried
across batches, so no task has to buffer a whole conversation. Oversized conversations are spilled to the shared
directory in chunks, along with their backpointers, leaving four bytes per chunk in memory. When the conversation
ends, those bytes determine each chunk's end state, and a join selects the corresponding moves.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    posexplode,
    right,
    row_number,
    rtrim,
    split,
    when,
)
from pyspark.sql.types import StructType

from moodtape.llm.edit_search import (
    AFTER_USER,
    BLANK,
    DUPLICATE,
    FAULTS,
    MOVE_BITS,
    MOVES,
    INITIAL_FRONTIER,
    STATES,
    TRUNCATED,
    EditCosts,
    EditSearch,
    trace_back,
)
from moodtape.llm.tasks import SLICE_BYTES, workspace
from moodtape.session import materialize

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

# Estimated memory overhead per turn, excluding its text.
_TURN_BYTES = 300

# Pass ids and turn numbers as strings, since pandas loses precision on large integers in columns with nulls.
_KEYS_AS_STRINGS = ("string(conv_id) as conv_id", "string(turn) as turn")

_TRACE_SCHEMA = (
    "conv_id string, turn string, role string, text string, fault string, "
    "position bigint, backpointers int, stretch bigint, state_after int"
)
_SUMMARY_SCHEMA = (
    "conv_id string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), hold_bytes: int = 16 << 20
) -> DataFrame:
    """Return the minimum-cost repair of each conversation, one row per edit.

    Ties are broken lexicographically by edit initials. ``step`` orders a conversation's edits. ``edit`` is Keep,
    Rerole, Delete or Insert; each has a ``cost`` and, except for Delete, produces a turn with ``new_role`` and
    ``text``. ``turn``, ``role`` and ``fault`` describe the input turn and are null for insertions, whose text is
    empty. ``fault`` is the first match among ``blank``, ``duplicate`` (same role and text as an earlier turn) and
    ``truncated`` (no terminal punctuation); the first two force deletion. Roles are compared by first character.

    Turns are sorted by number (nulls first), then role and text, so a repeated row is a duplicate. Null text is
    blank, null or empty roles are invalid, and null ids form one conversation. Long text is used in full, other
    columns are ignored, and empty input returns no rows. Each task buffers up to about ``hold_bytes``.
    """
    sorted_df = _with_faults(turns).selectExpr(
        *_KEYS_AS_STRINGS, "role", "text", "fault"
    )
    with workspace(turns.sparkSession):
        trace_df = materialize(
            _map_conversations(
                sorted_df,
                partial(_trace_conversation, EditSearch(costs), hold_bytes),
                _TRACE_SCHEMA,
            ),
            "traced",
        )
    key_casts = {
        name: col(name).cast(turns.schema[name].dataType)
        for name in ("conv_id", "turn")
    }
    return _moves_to_edits(_with_chosen_moves(trace_df), costs).withColumns(key_casts)


def repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the turns of the repaired conversations, with ``step`` as the sort key."""
    return edits.where("edit != 'Delete'").selectExpr(
        "conv_id", "step", "new_role as role", "text"
    )


def repair_report(edits: DataFrame) -> DataFrame:
    """Summarize each conversation's faults and the ``cost``, ``audit`` trail and SHA-256 of its repair.

    ``gaps`` counts missing turn numbers between the first and last turn, and ``illegal`` counts invalid role
    transitions between adjacent turns. ``audit`` holds the initial of every edit. The hash covers the repaired
    turns as ``role:text`` lines and is computed incrementally, so only the audit grows with conversation length.
    """
    sorted_df = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    columns = [*_KEYS_AS_STRINGS, "role", "text", "fault", "edit", "new_role", "cost"]
    report = _map_conversations(
        sorted_df.selectExpr(*columns), _summarize, _SUMMARY_SCHEMA
    )
    return report.withColumn(
        "conv_id", col("conv_id").cast(edits.schema["conv_id"].dataType)
    )


def _with_faults(turns: DataFrame) -> DataFrame:
    """Sort turns and add ``fault``. Duplicates are detected by a sort within the same shuffle, not an in-memory set."""
    ending = right(rtrim(coalesce("text", lit("")), lit(WHITE_SPACE)), lit(1))
    fault = (
        when(ending == "", BLANK)
        .when(col("copy") > 1, DUPLICATE)
        .when(~ending.isin(*SENTENCE_ENDS), TRUNCATED)
    )
    return (
        turns.select(
            "conv_id",
            "turn",
            *(make_valid_utf8(name).alias(name) for name in ("role", "text")),
        )
        .repartition("conv_id")
        .withColumn(
            "copy",
            row_number().over(
                Window.partitionBy("conv_id", "role", "text").orderBy("turn")
            ),
        )
        .sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
        .withColumn("fault", fault)
    )


def _map_conversations(
    sorted_df: DataFrame, func: Callable[[Iterator], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each conversation, streaming its turns across batch boundaries."""
    column_names = StructType.fromDDL(ddl).names

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turns = chain.from_iterable(batch.itertuples(index=False) for batch in batches)
        rows, buffer_bytes = [], 0
        for _, conversation in groupby(turns, attrgetter("conv_id")):
            for row in func(conversation):
                rows.append(row)
                buffer_bytes += _TURN_BYTES + sum(
                    len(value) for value in row if isinstance(value, str)
                )
                if buffer_bytes > SLICE_BYTES:
                    yield pd.DataFrame(rows, columns=column_names, dtype=object)
                    rows, buffer_bytes = [], 0
        yield pd.DataFrame(rows, columns=column_names, dtype=object)

    return sorted_df.mapInPandas(process_partition, ddl)


def _trace_conversation(
    search: EditSearch, hold_bytes: int, conversation: Iterator
) -> Iterator[tuple]:
    """Yield ``_TRACE_SCHEMA`` rows: turns with backpointers, any trailing insertions, and chunk end states.

    Turns in the final chunk carry only the chosen backpointer. Spilled turns carry four, one for each
    possible end state of their chunk, which is identified by the ``stretch`` column.
    """
    frontier, buffer, backpointers, buffer_bytes = INITIAL_FRONTIER, [], [], 0
    chunk_start_states: list[bytes] = []
    for position, turn in enumerate(conversation):
        if buffer_bytes > hold_bytes:
            paths, start_states = zip(
                *(trace_back(backpointers, state) for state in STATES)
            )
            packed = np.column_stack(paths).view("<i4").ravel().tolist()
            yield from (
                (*row, pointers, len(chunk_start_states), None)
                for row, pointers in zip(buffer, packed)
            )
            chunk_start_states.append(bytes(start_states))
            buffer, backpointers, buffer_bytes = [], [], 0
        frontier, pointers = search.advance(frontier, turn.role, turn.fault)
        buffer.append((*turn, position))
        backpointers.append(pointers)
        buffer_bytes += _TURN_BYTES + len(turn.text or "")

    null_turn = (turn.conv_id, None, None, None, None)
    state, final_backpointer = search.close(frontier)
    best_path, state = trace_back(backpointers, state)
    yield from (
        (*row, backpointer, None, None) for row, backpointer in zip(buffer, best_path)
    )
    if final_backpointer is not None:
        yield (*null_turn, position + 1, final_backpointer, None, None)
    for chunk_id in reversed(range(len(chunk_start_states))):
        yield (*null_turn, None, None, chunk_id, state)
        state = chunk_start_states[chunk_id][state]


def _with_chosen_moves(trace_df: DataFrame) -> DataFrame:
    """Select each turn's backpointer on the best path. Only spilled turns require a join."""
    chunks = trace_df.where("state_after is not null").selectExpr(
        "conv_id as ended", "stretch as number", "state_after"
    )
    turns = trace_df.where("position is not null").drop("state_after")
    spilled = turns.join(chunks, expr("conv_id <=> ended and stretch = number"))
    resolved = spilled.withColumn(
        "backpointers", expr("shiftright(backpointers, 8 * state_after) & 255")
    )
    return turns.where("stretch is null").union(resolved.select(turns.columns))


def _moves_to_edits(moves_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Explode each move into one row per edit. Assigned roles alternate, starting from the state before the move."""
    move = lit(list(MOVES))[col("backpointers") % (1 << MOVE_BITS)]
    is_reply = (
        f"(int(shiftright(backpointers, {MOVE_BITS}) = {AFTER_USER}) + place) % 2 = 1"
    )
    keep_cost = f"if(fault = '{TRUNCATED}', {costs.truncated}L, 0L)"
    return moves_df.select(
        "*", posexplode(split(move, "")).alias("place", "letter")
    ).selectExpr(
        "conv_id",
        f"position * {max(map(len, MOVES))} + place as step",
        "map('D', 'Delete', 'I', 'Insert', 'K', 'Keep', 'R', 'Rerole')[letter] as edit",
        *(
            f"if(letter = 'I', null, {name}) as {name}"
            for name in ("turn", "role", "fault")
        ),
        f"case letter when 'D' then null when 'K' then role else if({is_reply}, 'assistant', 'user') end as new_role",
        "if(letter = 'I', '', text) as text",
        f"""case letter when 'D' then {costs.delete} when 'I' then {costs.insert}
                        when 'R' then {costs.rerole} + {keep_cost} else {keep_cost} end as cost""",
    )


def _summarize(edits: Iterator) -> Iterator[tuple]:
    """Aggregate one conversation's edits into a ``_SUMMARY_SCHEMA`` row."""
    faults = Counter()
    audit = bytearray()
    digest = sha256()
    separator = ""
    gaps = illegal = cost = 0
    prev_turn = prev_initial = None
    for edit in edits:
        cost += edit.cost
        audit.append(ord(edit.edit[0]))
        if edit.edit != "Delete":
            digest.update(f"{separator}{edit.new_role}:{edit.text}".encode())
            separator = "\n"
        if edit.edit != "Insert":
            faults[edit.fault] += 1
            role_initial = (edit.role or "")[:1]
            illegal += (
                prev_initial is not None
                and prev_initial + role_initial not in VALID_ROLE_TRANSITIONS
            )
            prev_initial = role_initial
        if edit.turn is not None:
            gaps += 0 if prev_turn is None else max(int(edit.turn) - prev_turn - 1, 0)
            prev_turn = int(edit.turn)
    yield edit.conv_id, gaps, *(
        faults[name] for name in FAULTS
    ), illegal, cost, audit.decode(), digest.hexdigest()
