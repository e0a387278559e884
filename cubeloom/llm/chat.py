"""Pack conversations into token prefix trees so that shared leading turns are trained on once.

Sorting conversations by their turns puts them in the depth-first order of their prefix tree.
Each task then streams through its range partition and appends to the current tree only the turns
after a conversation diverges from the previous one. This spreads a very common prefix across
many tasks and trees, each within the token budget.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, make_valid_utf8, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cubeloom.llm.arrays import flatten_bytes, chunk_slices
from cubeloom.llm.bpe import Encoder, load_vocabulary

# Chat template: opening and closing delimiters per role, then the fallback for any other role.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
ROLE_START = "<|role|>"
TEXT_START = "<|text|>"
TEXT_END = "<|end|>"

TREE_SCHEMA = """
    tree_id long,
    token_ids array<int>,
    position_ids array<int>,
    loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, attends: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: long, node: int>>
"""
CONVERSATION_SCHEMA = """
    conv_id long,
    formatted string,
    turns array<struct<role: string, text: string>>,
    loss_texts array<string>
"""

Turn = tuple[str, str]


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str | None = None,
    tokens_per_tree: int = 16_384,
    conversations_per_tree: int = 1024,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per prefix tree.

    ``token_ids`` holds each distinct turn of a tree once, in depth-first order. ``position_ids``
    count along the path from the root, and ``loss_mask`` marks assistant text. ``nodes`` gives
    each turn's span and the spans it ``attends`` to: its ancestors and, causally, itself.
    ``conversations`` maps each conversation to its final node.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows become
    separate turns, a null role or text is treated as empty, and rows with a null ``conv_id`` are
    dropped. Other columns are ignored. A new tree is started when the current one is full.
    Conversations are never split or truncated: each is processed as a single record, and one
    that exceeds the token budget gets its own tree.
    """
    vocabulary = load_vocabulary(tokenizer_file)
    template = ChatTemplate(token.decode() for token in vocabulary.specials)
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tree = Encoder(vocabulary), _PrefixTree()
        for batch in batches:
            for chunk in chunk_slices(batch["size"].to_numpy(), 1 << 20):
                tree_rows = []
                for conv_id, path, tokens in _tokenize_conversations(
                    batch[chunk], template, encoder
                ):
                    if not tree.has_room(
                        path, tokens, tokens_per_tree, conversations_per_tree
                    ):
                        tree_rows.append(tree.as_row())
                        tree = _PrefixTree()
                    tree.add(conv_id, path, tokens)
                yield pa.RecordBatch.from_pylist(tree_rows, schema)
        if tree.conversations:
            yield pa.RecordBatch.from_pylist([tree.as_row()], schema)

    turn_struct = expr(
        "struct(turn IS NULL, turn, nvl(role, '') AS role, nvl(text, '') AS text)"
    )
    return (
        turns.where("conv_id IS NOT NULL")
        .withColumns({name: make_valid_utf8(name) for name in ("role", "text")})
        .groupBy(col("conv_id").cast("long").alias("conv_id"))
        .agg(
            sort_array(collect_list(turn_struct)).alias("turns"),
            expr("sum(nvl(octet_length(text), 0) + 1) AS size"),
        )
        .withColumn(
            "path", expr("transform(turns, turn -> xxhash64(turn.role, turn.text))")
        )
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .drop("path")
        .mapInArrow(build_trees, TREE_SCHEMA)
    )


def read_conversations(
    trees: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns the ``formatted`` text, the ``turns`` parsed from it, and the ``loss_texts`` selected
    by the loss mask. Both ``turns`` and ``loss_texts`` are unescaped.
    """
    vocabulary = load_vocabulary(tokenizer_file)
    template = ChatTemplate(token.decode() for token in vocabulary.specials)
    pieces = pa.array(vocabulary.pieces, pa.binary())
    schema = to_arrow_schema(StructType.fromDDL(CONVERSATION_SCHEMA))

    def decode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts, conversation_counts = (
                pc.list_value_length(batch[name]).to_numpy().astype(int)
                for name in ("token_ids", "conversations")
            )
            for chunk in chunk_slices(token_counts * conversation_counts, 1 << 19):
                tree_structs = batch[chunk].to_struct_array()
                rows = [
                    row
                    for tree in tree_structs
                    for row in _decode_tree(tree, template, pieces)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    projected = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return projected.mapInArrow(decode_trees, CONVERSATION_SCHEMA)


class ChatTemplate:
    """Wraps turns in role delimiters and escapes delimiters and special tokens in their text.

    The first character of a control string is escaped as ``&#<code point>;``, as is an
    ampersand that already starts such an escape sequence. All other text is unchanged.
    """

    def __init__(self, special_tokens: Iterable[str] = ()):
        delimiters = [
            delimiter for pair in ROLE_DELIMITERS.values() for delimiter in pair
        ]
        control_strings = [
            *delimiters,
            ROLE_START,
            TEXT_START,
            TEXT_END,
            *special_tokens,
        ]
        self._control = re.compile(f"({'|'.join(map(re.escape, control_strings))})")
        self._initials = sorted({control[0] for control in [*control_strings, "&"]})
        self._escaped = re.compile(
            f"&#({'|'.join(str(ord(char)) for char in self._initials)});"
        )
        self._unsafe = re.compile(
            f"(?={self._control.pattern}|{self._escaped.pattern}).", re.S
        )

    def escape(self, text: str) -> str:
        """Escape all control strings in the text."""
        if not any(char in text for char in self._initials):
            return text
        return self._unsafe.sub(lambda match: f"&#{ord(match[0])};", text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return self._escaped.sub(lambda match: chr(int(match[1])), text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return a turn's opening delimiter, escaped text and closing delimiter."""
        fallback = f"{ROLE_START}{self.escape(role)}{TEXT_START}", TEXT_END
        opening, closing = ROLE_DELIMITERS.get(role, fallback)
        return opening, self.escape(text), closing

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a rendered conversation into (role, text) pairs."""
        roles = {opening: role for role, (opening, _) in ROLE_DELIMITERS.items()}
        parts, turns = self._control.split(formatted), []
        for delimiter, text in zip(
            parts[1::2], map(self.unescape, parts[2::2]), strict=True
        ):
            if delimiter == ROLE_START:
                roles[TEXT_START] = text
            elif delimiter in roles:
                turns.append((roles[delimiter], text))
        return turns


@dataclass
class _PrefixTree:
    """A prefix tree built in depth-first order that tracks the path to the last added node."""

    size: int = 0
    columns: list[tuple[np.ndarray, ...]] = field(default_factory=list)
    nodes: list[tuple[int, int, list[tuple[int, int]]]] = field(default_factory=list)
    conversations: list[tuple[int, int]] = field(default_factory=list)
    path: list[tuple[Turn, int]] = field(default_factory=list)

    def has_room(
        self,
        turns: Sequence[Turn],
        tokens: Sequence,
        max_tokens: int,
        max_conversations: int,
    ) -> bool:
        """Return whether the tree is empty, or the conversation shares a prefix and fits."""
        prefix_len = self._shared(turns)
        n_new_tokens = sum(len(token_ids) for token_ids, _ in tokens[prefix_len:])
        return not self.conversations or (
            prefix_len > 0
            and len(self.conversations) < max_conversations
            and (not n_new_tokens or self.size + n_new_tokens <= max_tokens)
        )

    def add(self, conv_id: int, turns: Sequence[Turn], tokens: Sequence) -> None:
        """Insert a conversation, reusing its common prefix with the current path."""
        prefix_len = self._shared(turns)
        del self.path[prefix_len:]
        for turn, encoded_turn in zip(
            turns[prefix_len:], tokens[prefix_len:], strict=True
        ):
            self._add_node(turn, *encoded_turn)
        self.conversations.append((conv_id, self.path[-1][1]))

    def as_row(self) -> dict:
        """Convert the tree to a row, using its smallest ``conv_id`` as the ``tree_id``."""
        token_columns = map(np.concatenate, zip(*self.columns, strict=True))
        return {
            "tree_id": min(self.conversations)[0],
            **dict(
                zip(
                    ("token_ids", "position_ids", "loss_mask"),
                    token_columns,
                    strict=True,
                )
            ),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }

    def _shared(self, turns: Sequence[Turn]) -> int:
        depth = min(len(turns), len(self.path))
        return next((i for i in range(depth) if turns[i] != self.path[i][0]), depth)

    def _add_node(
        self, turn: Turn, token_ids: np.ndarray, loss_mask: np.ndarray
    ) -> None:
        attention_spans = list(self.nodes[self.path[-1][1]][2]) if self.path else []
        position = sum(end - start for start, end in attention_spans)
        position_ids = np.arange(position, position + len(token_ids), dtype=np.int32)
        self.columns.append((token_ids, position_ids, loss_mask))
        start = self.size
        self.size = end = start + len(token_ids)
        is_contiguous = attention_spans and attention_spans[-1][1] == start
        attention_spans.append(
            (attention_spans.pop()[0] if is_contiguous else start, end)
        )
        self.path.append((turn, len(self.nodes)))
        self.nodes.append((start, end, attention_spans))


def _tokenize_conversations(
    batch: pa.RecordBatch, template: ChatTemplate, encoder: Encoder
) -> Iterator[tuple[int, list[Turn], list]]:
    """Yield each conversation's id, its turns, and the token ids and loss mask of each turn."""
    paths = [
        [(turn["role"], turn["text"]) for turn in row]
        for row in batch["turns"].to_pylist()
    ]
    unique_turns = list(dict.fromkeys(turn for path in paths for turn in path))
    parts = pa.array([part for turn in unique_turns for part in template.render(*turn)])
    encoded = pa.concat_arrays(encoder.encode(parts))
    token_ids = encoded.values.to_numpy()
    offsets = encoded.offsets.to_numpy()
    has_loss = [
        flag for role, _ in unique_turns for flag in (False, role == "assistant", False)
    ]
    loss_mask = np.repeat(has_loss, np.diff(offsets))
    tokens_by_turn = {
        turn: (token_ids[start:end], loss_mask[start:end])
        for turn, (start, end) in zip(
            unique_turns, pairwise(offsets[::3].tolist()), strict=True
        )
    }
    for conv_id, path in zip(batch["conv_id"].to_pylist(), paths, strict=True):
        yield conv_id, path, [tokens_by_turn[turn] for turn in path]


def _decode_tree(
    tree: pa.StructScalar, template: ChatTemplate, pieces: pa.Array
) -> Iterator[dict]:
    """Yield one row per conversation in a tree, decoding the tree's tokens only once."""
    data, offsets = flatten_bytes(pieces.take(tree["token_ids"].values))
    mask_changes = np.diff(
        np.asarray(tree["loss_mask"].values), prepend=False, append=False
    )
    loss_spans = mask_changes.nonzero()[0].reshape(-1, 2)

    def decode_span(start: int, end: int) -> str:
        return data[offsets[start] : offsets[end]].tobytes().decode()

    for conversation in tree["conversations"].as_py():
        attention_spans = tree["nodes"][conversation["node"]]["attends"].as_py()
        spans = [(span["start"], span["end"]) for span in attention_spans]
        formatted = "".join(decode_span(*span) for span in spans)
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": formatted,
            "turns": template.parse(formatted),
            "loss_texts": [
                template.unescape(decode_span(*span))
                for first, last in loss_spans[:, 0].searchsorted(spans)
                for span in loss_spans[first:last]
            ],
        }
