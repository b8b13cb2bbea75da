"""SentencePiece text normalization that maps each normalized byte back to its offset in the source text."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SPACE_SYMBOL = "▁".encode()

# Maps the start offset of a rule match in a text to its (end offset, replacement).
Rules = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A model's compiled rules: a double-array trie of source strings, followed by NUL-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._jumps = (units >> 10) << ((units & 0x200) >> 6)
        self._ends_rule = (units & 0x100) > 0
        self._values = units & 0x7FFFFFFF
        self._replacements = compiled[4 + trie_size :]

    def longest_rules(self, data: np.ndarray) -> Rules:
        """Find the longest matching rule at each offset. Trie traversal is vectorized, advancing one byte per step."""
        if not len(self._labels):
            return {}
        matches: Rules = {}
        starts = np.arange(len(data))
        nodes = np.full(len(data), self._jumps[0])
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            nodes = nodes ^ labels
            has_edge = self._labels.take(nodes, mode="clip") == labels
            starts = starts[has_edge]
            nodes = nodes[has_edge]
            depth = depth + 1
            is_terminal = self._ends_rule[nodes]
            nodes = nodes ^ self._jumps[nodes]
            for start, value in zip(
                starts[is_terminal].tolist(), self._values[nodes[is_terminal]].tolist()
            ):
                matches[start] = (
                    start + depth,
                    self._replacements[value : self._replacements.index(0, value)],
                )
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return matches


def _character_starts(data: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte, the offset of the first byte of its character."""
    return np.maximum.accumulate(
        np.arange(len(data), dtype=np.int32) * ((data & 0xC0) != 0x80)
    )


def _apply_rules(text: bytes, rules: Rules) -> tuple[bytes, np.ndarray]:
    """Apply the rules left to right, mapping each output byte to the start offset of its rule match or character."""
    offsets = _character_starts(np.frombuffer(text, np.uint8))
    parts, part_offsets, cursor = [], [], 0
    for start, (end, replacement) in sorted(rules.items()):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
            part_offsets += [
                offsets[cursor:start],
                np.full(len(replacement), start, np.int32),
            ]
            cursor = end
    return b"".join([*parts, text[cursor:]]), np.concatenate(
        [*part_offsets, offsets[cursor:]]
    )


def _skip_leading_spaces(text: bytes, rules: Rules) -> int:
    position = 0
    while True:
        end, replacement = rules.get(
            position, (position + 1, text[position : position + 1])
        )
        if replacement != b" ":
            return position
        position = end


@dataclass(frozen=True)
class Normalizer:
    """A model's normalization settings. Rules are not applied inside ``protected`` symbols."""

    character_map: CharacterMap
    protected: Sequence[bytes]
    add_dummy_space: bool
    dummy_space_last: bool
    collapse_spaces: bool
    escape_spaces: bool

    def _rules_in(self, text: bytes) -> Rules:
        rules = self.character_map.longest_rules(np.frombuffer(text, np.uint8))
        for symbol in sorted(self.protected, key=len):
            for match in re.finditer(b"(?=%s)" % re.escape(symbol), text):
                rules[match.start()] = match.start() + len(symbol), symbol
        return rules

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and the offset in ``text`` of each output byte, plus a final end offset."""
        rules = self._rules_in(text)
        start = _skip_leading_spaces(text, rules) if self.collapse_spaces else 0
        if start == len(text):
            return b"", np.array([start], np.int32)
        normalized, offsets = _apply_rules(text, rules)
        if self.collapse_spaces:
            data = np.frombuffer(normalized, np.uint8)
            is_space = np.append(True, data == 0x20)
            keep_mask = ~(is_space[1:] & is_space[:-1])
            normalized = data[keep_mask].tobytes()
            offsets = offsets[keep_mask]
        offsets = np.append(offsets, np.int32(len(text)))

        space = SPACE_SYMBOL if self.escape_spaces else b" "
        if self.add_dummy_space and not self.dummy_space_last:
            normalized = b" " + normalized
            offsets = np.append(np.int32(start), offsets)
        widths = 1 + (len(space) - 1) * (
            np.frombuffer(normalized + b"\0", np.uint8) == 0x20
        )
        normalized = normalized.replace(b" ", space)
        offsets = np.repeat(offsets, widths)
        end = len(normalized)
        while self.collapse_spaces and normalized.endswith(space, 0, end):
            end -= len(space)
        if self.add_dummy_space and self.dummy_space_last:
            return normalized[:end] + space, np.append(
                offsets[:end], np.full(len(space) + 1, offsets[end])
            )
        return normalized[:end], offsets[: end + 1]
