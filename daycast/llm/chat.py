"""Format conversations as prefix trees so that shared leading turns are trained on only once.

Each task receives conversations in depth-first prefix tree order, so it only needs to build one tree at a time.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from daycast.llm.arrays import ranges_by_size
from daycast.llm.chat_template import ChatTemplate
from daycast.llm.conversations import PART_BYTES, TURN_OVERHEAD_BYTES, gather_examples
from daycast.llm.frames import broadcast_model
from daycast.llm.tokenizing import ByteTokenizer

TRAINED_ROLE = "assistant"
TOKENIZE_BYTES = 2 * 1024**2
ITEMS_PER_BATCH = 1 << 20

_INTERVAL = [("start", pa.int32()), ("stop", pa.int32())]
_TURN = [
    *_INTERVAL,
    ("shared_by", pa.int32()),
    ("attends", pa.list_(pa.struct(_INTERVAL))),
]
_TREE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "turns": pa.list_(pa.struct(_TURN)),
        "conversations": pa.list_(
            pa.struct(
                {"conv_id": pa.int64(), "part": pa.int64(), "last_turn": pa.int32()}
            )
        ),
    }
)
_CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)


class EncodedTurn(NamedTuple):
    """The token IDs and loss mask of a formatted turn."""

    ids: np.ndarray
    loss: np.ndarray


@dataclass
class _Node:
    turn: EncodedTurn
    start: int
    position: int
    attends: list[tuple[int, int]]
    shared_by: int = 0


@dataclass
class PrefixTree:
    """A prefix tree built from conversations in depth-first order, so only the most recent path can be shared."""

    nodes: list[_Node] = field(default_factory=list)
    path: list[int] = field(default_factory=list)
    conversations: list[tuple[int | None, int | None, int]] = field(
        default_factory=list
    )
    tokens: int = 0

    def shared_turns(self, turns: list[EncodedTurn]) -> int:
        """Count the leading turns of a conversation that are already in the tree."""
        for depth, (node_index, turn) in enumerate(zip(self.path, turns)):
            if not np.array_equal(self.nodes[node_index].turn.ids, turn.ids):
                return depth
        return min(len(self.path), len(turns))

    def add(
        self, conv_id: int | None, part: int | None, turns: list[EncodedTurn]
    ) -> None:
        """Add a conversation, appending only the turns after its shared prefix."""
        del self.path[self.shared_turns(turns) :]
        for turn in turns[len(self.path) :]:
            intervals = list(self.nodes[self.path[-1]].attends) if self.path else []
            position = sum(stop - start for start, stop in intervals)
            begin = (
                intervals.pop()[0]
                if intervals and intervals[-1][1] == self.tokens
                else self.tokens
            )
            self.path.append(len(self.nodes))
            self.nodes.append(
                _Node(
                    turn,
                    self.tokens,
                    position,
                    [*intervals, (begin, self.tokens + len(turn.ids))],
                )
            )
            self.tokens += len(turn.ids)
        for node_index in self.path:
            self.nodes[node_index].shared_by += 1
        self.conversations.append((conv_id, part, self.path[-1]))

    def row(self) -> dict[str, Any]:
        """Convert the tree to an output row."""
        nodes = self.nodes
        return {
            "tree_id": self.conversations[0][0],
            "input_ids": np.concatenate([node.turn.ids for node in nodes]).view(
                np.int32
            ),
            "position_ids": np.concatenate(
                [np.arange(len(n.turn.ids), dtype=np.int32) + n.position for n in nodes]
            ),
            "loss_mask": np.concatenate([node.turn.loss for node in nodes]),
            "turns": [
                (
                    node.start,
                    node.start + len(node.turn.ids),
                    node.shared_by,
                    node.attends,
                )
                for node in nodes
            ],
            "conversations": self.conversations,
        }


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 16_384,
    max_conversations: int = 1024,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format and tokenize ``conv_id, turn, role, text`` rows into one row per conversation prefix tree.

    ``input_ids`` contains each turn of the tree once, in depth-first order. ``position_ids`` are numbered as if each
    conversation were a standalone sequence, and ``loss_mask`` selects the assistant's text. For each turn, ``turns``
    holds its ``start`` and ``stop`` offsets, the number of conversations sharing it (``shared_by``), and its causal
    attention intervals (``attends``), which cover the turn and its ancestors. ``conversations`` records each
    conversation's ``last_turn``; the ID of the first conversation is the ``tree_id``.

    A tree that would exceed ``max_tokens`` or ``max_conversations`` continues in another row, which repeats the
    shared turns. A conversation of up to ``part_bytes`` is one training example with a null ``part``. Longer ones
    are split at turn boundaries into examples of about that size with ascending ``part`` numbers. All turns are
    preserved, and no task has to load the full conversation.

    Turns are ordered by ``turn`` (nulls last), with ties within an example broken by role and text. Duplicate rows
    are kept. Null roles and texts are treated as empty strings, rows with a null ``conv_id`` form one conversation,
    other columns are ignored, and empty input produces no trees.
    """
    tokenizer_bc = broadcast_model(turns_df.sparkSession, ByteTokenizer(tokenizer_path))

    def build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        tree = PrefixTree()
        for conv_id, part, encoded in _encode_conversations(
            batches, tokenizer_bc.value
        ):
            num_shared = tree.shared_turns(encoded)
            fits = tree.tokens + sum(
                len(turn.ids) for turn in encoded[num_shared:]
            ) <= max(max_tokens, tree.tokens)
            if tree.nodes and not (
                num_shared and fits and len(tree.conversations) < max_conversations
            ):
                yield tree.row()
                tree = PrefixTree()
            tree.add(conv_id, part, encoded)
        if tree.nodes:
            yield tree.row()

    def format_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batch_rows(build_trees(batches), _TREE_SCHEMA, "input_ids")

    return gather_examples(turns_df, part_bytes).mapInArrow(
        format_partition, from_arrow_schema(_TREE_SCHEMA)
    )


def decode_conversations(
    trees_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each conversation as the model sees it, from the tokens that its last turn attends to.

    Returns ``conv_id, part``, the ``formatted`` text, the ``turns`` parsed from it, and ``loss_text``: all text
    selected by the loss mask, unescaped and concatenated.
    """
    tokenizer_bc = broadcast_model(trees_df.sparkSession, ByteTokenizer(tokenizer_path))

    def decode_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        template = ChatTemplate(tokenizer_bc.value.special_strings)
        for ids, loss_mask, nodes, conversations in (
            tree for batch in batches for tree in zip(*batch.columns)
        ):
            ids = ids.values.to_numpy()
            loss_mask = loss_mask.values.to_numpy(False)
            decoded_turn_index = None
            for conversation in conversations.as_py():
                if conversation["last_turn"] != decoded_turn_index:
                    decoded_turn_index = conversation["last_turn"]
                    intervals = nodes[decoded_turn_index]["attends"].as_py()
                    indices = np.concatenate(
                        [
                            np.arange(interval["start"], interval["stop"])
                            for interval in intervals
                        ]
                    )
                    decoded = _decode_conversation(
                        ids[indices], loss_mask[indices], tokenizer_bc.value, template
                    )
                yield {
                    "conv_id": conversation["conv_id"],
                    "part": conversation["part"],
                    **decoded,
                }

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batch_rows(decode_trees(batches), _CONVERSATION_SCHEMA, "formatted")

    input_df = trees_df.select("input_ids", "loss_mask", "turns", "conversations")
    return input_df.mapInArrow(
        decode_partition, from_arrow_schema(_CONVERSATION_SCHEMA)
    )


def _encode_conversations(
    batches: Iterable[pa.RecordBatch], tokenizer: ByteTokenizer
) -> Iterator[tuple[int | None, int | None, list[EncodedTurn]]]:
    """Tokenize each turn's prefix, text and suffix separately so that no token crosses a loss mask boundary."""
    template = ChatTemplate(tokenizer.special_strings)
    for batch in batches:
        lengths = (
            pc.binary_length(batch["turns"].flatten().field("text")).to_numpy()
            + TURN_OVERHEAD_BYTES
        )
        for start, stop in ranges_by_size(
            np.bincount(pc.list_parent_indices(batch["turns"]), lengths), TOKENIZE_BYTES
        ):
            rows = batch.slice(start, stop - start).to_pylist()
            turns = [turn for row in rows for turn in row["turns"]]
            parts = [
                part
                for turn in turns
                for part in template.parts(turn["role"], turn["text"])
            ]
            ids, offsets = tokenizer.encode(pa.array(parts, pa.large_string()))
            in_loss = [
                flag
                for turn in turns
                for flag in (False, turn["role"] == TRAINED_ROLE, False)
            ]
            splits = offsets[3:-1:3]
            encoded = map(
                EncodedTurn,
                np.split(ids, splits),
                np.split(np.repeat(in_loss, np.diff(offsets)), splits),
            )
            for row in rows:
                yield row["conv_id"], row["part"], [next(encoded) for _ in row["turns"]]


def _decode_conversation(
    ids: np.ndarray,
    loss_mask: np.ndarray,
    tokenizer: ByteTokenizer,
    template: ChatTemplate,
) -> dict[str, Any]:
    segments = [
        tokenizer.decode(segment)
        for segment in np.split(ids, np.flatnonzero(np.diff(loss_mask)) + 1)
    ]
    formatted = "".join(segments)
    loss_text = "".join(map(template.unescape, segments[1::2]))
    return {
        "formatted": formatted,
        "turns": template.parse(formatted),
        "loss_text": loss_text,
    }


def _batch_rows(
    rows: Iterable[dict[str, Any]], schema: pa.Schema, size_column: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of bounded size, measured by the total length of their ``size_column`` values."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row[size_column])
        if size >= ITEMS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
