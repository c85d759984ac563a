"""Chat turn formatting and tokenization, with escaping so that text cannot be parsed as a marker."""

import re
from dataclasses import dataclass
from functools import cached_property

from tenurebook.llm.tokenizing import load_tokenizer

ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a chat turn: ``role_start``, role, ``role_end``, text, ``turn_end``.

    The three markers and the ``reserved`` strings are the control strings. The loss mask covers the
    text of ``trained_role`` turns, and also their end marker if ``train_turn_end`` is set.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>")
    trained_role: str = "assistant"
    train_turn_end: bool = False

    def __post_init__(self) -> None:
        controls = (*self.markers, *self.reserved)
        if len(set(self.markers)) < 3 or any(len(c) < 2 or "\\" in c for c in controls):
            raise ValueError(
                "control strings must differ and have two characters but no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The role and turn delimiters."""
        return self.role_start, self.role_end, self.turn_end

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Remove the backslashes added by ``escape``."""
        return ESCAPE_PATTERN.sub(r"\1", text)

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        controls = (*self.markers, *self.reserved)
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        ]
        return re.compile("|".join([r"\\", *patterns]))


class ChatCodec:
    """Encodes and decodes turns using a template and a lossless, byte-level tokenizer.

    Markers are assigned the ids immediately after the tokenizer's vocabulary.
    """

    def __init__(self, template: ChatTemplate, tokenizer_file: str) -> None:
        self.template = template
        self._tokenizer = load_tokenizer(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        self.first_marker = self._tokenizer.get_vocab_size()
        probe = " Two  Words\n\té"
        if self.decode(self._encode(probe)) != probe:
            raise ValueError(f"{tokenizer_file} doesn't give its text back unchanged")

    def encode_turn(self, role: str, text: str) -> tuple[list[int], list[bool]]:
        """Return the token ids and loss mask for one turn."""
        role_start, role_end, turn_end = range(self.first_marker, self.first_marker + 3)
        header = [role_start, *self._encode(role), role_end]
        body = self._encode(text)
        is_trained = role == self.template.trained_role
        loss_mask = [False] * len(header) + [is_trained] * len(body)
        return [*header, *body, turn_end], [
            *loss_mask,
            is_trained and self.template.train_turn_end,
        ]

    def decode(self, ids: list[int]) -> str:
        """Decode token ids that contain no markers. The returned text is still escaped."""
        return self._tokenizer.decode(ids, skip_special_tokens=False)

    def _encode(self, text: str) -> list[int]:
        escaped = [self.template.escape(text)]
        return self._tokenizer.encode_batch_fast(escaped, add_special_tokens=False)[
            0
        ].ids
