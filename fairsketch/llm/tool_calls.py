"""Chat transcripts in which each tool call is validated and followed by its result.

Logs record results in arrival order. This module hash-joins calls and results on the call id, sorts
each message's calls topologically by their dependencies, and moves each result directly after the
message that made the call. Linking handles only ids and digests, and is keyed by call rather than
by conversation, so conversation length is unbounded.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fairsketch.llm.json_values import (
    Schema,
    canonical_json,
    check_schema,
    parse_json,
    iter_violations,
)
from fairsketch.llm.tables import (
    SaveFunction,
    broadcast_if_small,
    materialize,
    workspace,
)
from fairsketch.plans.frames import local_frame
from fairsketch.validation import require_at_least

TOOL_CALL_TYPE = (
    "struct<id: string, name: string, arguments: string, depends_on: array<string>>"
)
MESSAGE_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    f"tool_calls array<{TOOL_CALL_TYPE}>, tool_call_id string"
)
# A message with tool calls shares a ``step`` with its results; ``position`` orders rows within it.
SORT_COLUMNS = ["conv_id", "turn", "step", "position", "key"]
RENDERED_SCHEMA = (
    "conv_id long, turn long, step binary, position int, key binary, "
    "json string, n_calls long, problems array<string>, results array<binary>"
)
NUMBERED_SCHEMA = "range int, conv_id long, message_no long, message string, n_calls long, problems array<string>"
TIEBREAK_CHARS = 64
SPLIT_CONVERSATION_PROBLEM = "split_conversation"
ROLES = ("system", "user", "assistant", "tool")


def link_messages(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Link tool calls to their results, then number each message and render it as JSON.

    Returns ``conv_id, message_no, message, n_calls, problems``.

    ``messages`` has the columns of ``MESSAGE_SCHEMA``. A message with role ``tool`` is the result
    of the call in the same conversation identified by ``tool_call_id``. ``tools`` maps each tool to
    the JSON Schema of its arguments. Messages are numbered from 0 using a range-partitioned sort,
    so no task has to hold a whole conversation.

    Only exact duplicate rows are dropped. Invalid messages are kept, with their validation errors
    listed in ``problems``. The first call and the first result for an id are linked, and any other
    result keeps its original turn. Ties within a turn are broken by JSON prefix and then by digest,
    and messages with calls sort last. A message with a null ``conv_id`` or ``turn`` is neither
    linked nor numbered. Text is never truncated, and null text becomes an empty string. Other
    columns are ignored, and empty input produces empty output.
    """
    for schema in tools.values():
        check_schema(schema)
    sort_keys = [*SORT_COLUMNS[:-1], F.left("json", F.lit(TIEBREAK_CHARS)), "key"]
    with workspace(messages.sparkSession, "tool-calls") as save:
        rendered_df = _position_and_render_messages(messages, dict(tools), save).drop(
            "results"
        )
        sorted_df = rendered_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        numbered_df = materialize(
            sorted_df.mapInArrow(_number_within_range, NUMBERED_SCHEMA), "messages"
        )
    with_offsets_df = numbered_df.join(
        F.broadcast(_compute_range_offsets(numbered_df)), ["range", "conv_id"], "left"
    )
    message_no = (F.col("message_no") + F.coalesce("earlier", F.lit(0))).alias(
        "message_no"
    )
    return with_offsets_df.select(
        "conv_id", message_no, "message", "n_calls", "problems"
    )


def format_transcripts(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    messages_per_record: int | None = None,
) -> DataFrame:
    """Aggregate messages into one transcript record per conversation.

    Returns ``conv_id, part, transcript, n_messages, n_calls, problems, valid``.

    A transcript is the canonical JSON ``{"messages":[...]}`` built from ``link_messages``; see that
    function for how invalid rows are handled. An unnumbered message becomes a separate record with
    a null ``part``.

    Each record must fit in a single task. For larger conversations, use ``link_messages`` directly
    or set ``messages_per_record``. A conversation over that limit is split into multiple parts,
    each flagged with the problem ``split_conversation``.
    """
    if messages_per_record is not None:
        require_at_least(1, messages_per_record=messages_per_record)
    linked_df = link_messages(messages, tools)
    limit = messages_per_record or 2**63 - 1
    entry = F.struct("message_no", "message", "n_calls", "problems")
    numbered_df = linked_df.dropna(subset="message_no").withColumn(
        "part", F.expr(f"message_no div {limit}")
    )
    entries = F.sort_array(F.collect_list(entry)).alias("entries")
    records_df = numbered_df.groupBy("conv_id", "part").agg(entries)
    split_flags_df = numbered_df.filter(F.col("message_no") == limit).selectExpr(
        "conv_id", f"'{SPLIT_CONVERSATION_PROBLEM}' AS note"
    )
    unnumbered_df = linked_df.filter(F.isnull("message_no")).select(
        "conv_id", F.array(entry).alias("entries")
    )
    records_df = records_df.join(broadcast_if_small(split_flags_df), "conv_id", "left")

    transcript = F.concat(
        F.lit('{"messages":['), F.array_join("entries.message", ","), F.lit("]}")
    )
    problems = F.array_compact(
        F.array_append(F.flatten("entries.problems"), F.col("note"))
    )
    return records_df.unionByName(unnumbered_df, allowMissingColumns=True).select(
        "conv_id",
        "part",
        transcript.alias("transcript"),
        F.size("entries").cast("long").alias("n_messages"),
        F.aggregate(
            "entries.n_calls", F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("n_calls"),
        problems.alias("problems"),
        (F.size(problems) == 0).alias("valid"),
    )


def topological_order(dependencies: list[set[int]]) -> tuple[list[int], list[int]]:
    """Return the nodes in topological order (ties by index) and the nodes blocked by a cycle."""
    in_degree = list(map(len, dependencies))
    dependents = defaultdict(list)
    for node, predecessors in enumerate(dependencies):
        for predecessor in predecessors:
            dependents[predecessor].append(node)
    order = []
    ready = [node for node, degree in enumerate(in_degree) if not degree]
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependents[order[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return order, [node for node, degree in enumerate(in_degree) if degree]


def _position_and_render_messages(
    messages: DataFrame, tools: Mapping[str, Schema], save: SaveFunction
) -> DataFrame:
    """Compute each message's ``SORT_COLUMNS`` and JSON, shuffling only calls and results."""

    def render(df: DataFrame) -> DataFrame:
        return df.mapInArrow(partial(_render_batches, tools=tools), RENDERED_SCHEMA)

    digest = F.substring(F.unhex(F.sha2(F.to_json(F.struct("*")), 256)), 1, 16)
    keyed_df = save(_sanitize_messages(messages).withColumn("key", digest))
    has_calls = F.coalesce(F.array_size("tool_calls"), F.lit(0)) > 0
    is_result = F.col("role").eqNullSafe("tool")
    calls_df = keyed_df.filter(has_calls)
    results_df = keyed_df.filter(~has_calls & is_result)

    linked_df = calls_df.dropDuplicates(["key"]).join(
        _links(calls_df, results_df), "key", "left"
    )
    steps_df = save(render(linked_df.selectExpr("*", "key AS step", "-1 AS position")))
    result_positions_df = steps_df.selectExpr(
        "turn AS call_turn", "step", "posexplode(results) AS (position, key)"
    )
    positioned_df = results_df.join(
        broadcast_if_small(result_positions_df), "key", "left"
    )
    positioned_df = positioned_df.withColumn("turn", F.coalesce("call_turn", "turn"))
    non_calls_df = positioned_df.unionByName(
        keyed_df.filter(~has_calls & ~is_result), allowMissingColumns=True
    )
    return steps_df.union(save(render(non_calls_df)))


def _number_within_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate a sorted range partition and number each conversation's messages from 0."""
    partition_id = TaskContext.get().partitionId()
    prev_key = None
    prev_conv_id = None
    count = 0
    for batch in batches:
        row_indices, message_nos = [], []
        row_keys = zip(
            *(batch[name].to_pylist() for name in ("conv_id", "turn", "key"))
        )
        for row_index, (conv_id, turn, key) in enumerate(row_keys):
            if key != prev_key:
                count = count if conv_id == prev_conv_id else 0
                row_indices.append(row_index)
                message_nos.append(None if None in (conv_id, turn) else count)
                prev_key = key
                prev_conv_id = conv_id
                count = count + (message_nos[-1] is not None)
        deduped = batch.take(pa.array(row_indices, pa.int64()))
        partition_ids = pa.array([partition_id] * len(row_indices), pa.int32())
        yield pa.record_batch(
            [
                partition_ids,
                deduped["conv_id"],
                pa.array(message_nos, pa.int64()),
                *deduped.columns[len(SORT_COLUMNS) :],
            ],
            names=["range", "conv_id", "message_no", "message", "n_calls", "problems"],
        )


def _compute_range_offsets(numbered_df: DataFrame) -> DataFrame:
    """Compute message number offsets for conversations that span range partitions.

    Each row holds a partition, the last conversation in the partitions before it, and that
    conversation's message count so far (``earlier``).
    """
    non_null_df = numbered_df.dropna(subset="message_no")
    last_messages_df = non_null_df.groupBy("range").agg(
        F.max(F.struct("conv_id", "message_no"))
    )
    rows, prev_conv_id, offset = [], None, 0
    for partition_id, (conv_id, last_message_no) in sorted(last_messages_df.collect()):
        rows.append((partition_id, prev_conv_id, offset))
        prev_conv_id, offset = conv_id, last_message_no + 1 + (
            offset if conv_id == prev_conv_id else 0
        )
    return local_frame(
        numbered_df.sparkSession, rows, "range int, conv_id long, earlier long"
    )


def _sanitize_messages(messages: DataFrame) -> DataFrame:
    """Conform the input to ``MESSAGE_SCHEMA`` and replace invalid UTF-8 bytes with U+FFFD."""

    def sanitize_call(call: Column) -> Column:
        fields = [
            F.make_valid_utf8(call[name]).alias(name)
            for name in ("id", "name", "arguments")
        ]
        depends_on = F.transform(call["depends_on"], F.make_valid_utf8).alias(
            "depends_on"
        )
        return F.when(call.isNotNull(), F.struct(*fields, depends_on))

    string_columns = {
        name: F.make_valid_utf8(name) for name in ("role", "text", "tool_call_id")
    }
    call_columns = {"tool_calls": F.transform("tool_calls", sanitize_call)}
    return messages.to(StructType.fromDDL(MESSAGE_SCHEMA)).withColumns(
        string_columns | call_columns
    )


def _links(calls_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return, per message ``key``, the first call and first result of each id it references."""

    def get_first_occurrences(df: DataFrame, call_id: Column, alias: str) -> DataFrame:
        non_null_df = df.select("conv_id", "turn", "key", call_id.alias("id")).dropna()
        return non_null_df.groupBy("conv_id", "id").agg(
            F.min(F.struct("turn", "key")).alias(alias)
        )

    first_calls_df = get_first_occurrences(calls_df, F.explode("tool_calls.id"), "call")
    first_results_df = get_first_occurrences(
        results_df, F.col("tool_call_id"), "result"
    )
    links_df = first_calls_df.join(
        first_results_df.hint("shuffle_hash"), ["conv_id", "id"], "left"
    )
    referenced_ids = F.array_union(
        "tool_calls.id", F.flatten(F.array_compact("tool_calls.depends_on"))
    )
    references_df = calls_df.dropna(subset="turn").select(
        "key", "conv_id", F.explode(referenced_ids).alias("id")
    )
    links_by_message = references_df.join(links_df, ["conv_id", "id"]).groupBy("key")
    return links_by_message.agg(
        F.collect_set(F.struct("id", "call", "result")).alias("links")
    )


class _Message:
    """A rendered message: its JSON, its result keys in call order, and its validation problems."""

    def __init__(self, row: dict, tools: Mapping[str, Schema]):
        self._row, self._tools = row, tools
        self._links = {link["id"]: link for link in row.get("links") or []}
        self.calls = [call for call in row["tool_calls"] or [] if call]
        self.problems, self.results = [], []
        message = {"role": row["role"], "content": row["text"] or ""}
        if row["conv_id"] is None or row["turn"] is None:
            self._note("unplaced_message")
        if row["role"] not in ROLES:
            self._note("unknown_role")
        if row["role"] == "tool":
            message["tool_call_id"] = row["tool_call_id"]
            if row.get("call_turn") is None:
                self._note("unlinked_result", row["tool_call_id"])
        if self.calls:
            if row["role"] != "assistant":
                self._note("call_not_by_assistant")
            message["tool_calls"] = list(self._ordered_calls())
        self.json = canonical_json(message)

    def _note(self, *words: str | None) -> None:
        self.problems.append(
            f"turn {self._row['turn']}: {' '.join(filter(None, words))}"
        )

    def _ordered_calls(self) -> Iterator[dict]:
        index_by_id = {}
        for index, call in enumerate(self.calls):
            if (link := self._links.get(call["id"])) and link["call"][
                "key"
            ] == self._row["key"]:
                index_by_id.setdefault(call["id"], index)
        dependencies = [self._needs(call, index_by_id) for call in self.calls]
        order, blocked = topological_order(dependencies)
        for index in blocked:
            self._note("dependency_cycle", self.calls[index]["id"])
        for index in order + blocked:
            call = self.calls[index]
            if index_by_id.get(call["id"]) == index:
                self._add_result(self._links[call["id"]])
            else:
                self._note("missing_or_reused_id", call["id"])
            yield {
                "id": call["id"],
                "name": call["name"],
                "arguments": self._arguments(call),
            }

    def _needs(self, call: dict, index_by_id: dict[str, int]) -> set[int]:
        """Return the indices of the calls in this message that ``call`` depends on.

        Any other dependency must come from an earlier turn, or it is reported as unmet.
        """
        dependency_ids = dict.fromkeys(call["depends_on"] or [])
        for dep_id in dependency_ids:
            link = self._links.get(dep_id)
            if dep_id not in index_by_id and not (
                link and link["call"]["turn"] < self._row["turn"]
            ):
                self._note("unmet_dependency", call["id"], dep_id)
        return {
            index_by_id[dep_id] for dep_id in dependency_ids if dep_id in index_by_id
        }

    def _add_result(self, link: dict) -> None:
        if not (result := link["result"]):
            self._note("missing_result", link["id"])
            return
        if result["turn"] < self._row["turn"]:
            self._note("result_before_call", link["id"])
        self.results.append(result["key"])

    def _arguments(self, call: dict) -> object:
        """Parse and validate arguments. Null means no arguments; malformed JSON stays as text."""
        if call["name"] not in self._tools:
            self._note("unknown_tool", call["id"])
        try:
            arguments = parse_json(call["arguments"] or "{}")
        except ValueError:
            self._note("malformed_arguments", call["id"])
            return call["arguments"]
        for violation in iter_violations(
            arguments, self._tools.get(call["name"], True)
        ):
            self._note("invalid_arguments", call["id"], violation)
        return arguments


def _render_batches(
    batches: Iterator[pa.RecordBatch], tools: Mapping[str, Schema]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Deduplicate per batch to limit skew: duplicates all sort into the same range partition.
        batch = batch.take(pc.index_in(batch["key"].unique(), batch["key"]))
        messages = [_Message(row, tools) for row in batch.to_pylist()]
        rendered = {
            "json": [message.json for message in messages],
            "n_calls": [len(message.calls) for message in messages],
            "problems": pa.array(
                [message.problems for message in messages], pa.list_(pa.string())
            ),
            "results": pa.array(
                [message.results for message in messages], pa.list_(pa.binary())
            ),
        }
        yield pa.record_batch({name: batch[name] for name in SORT_COLUMNS} | rendered)
