"""Format conversations as training texts, with the parts that count towards the loss.

A template (see ``candlekit.llm.template``) marks the turns with control
strings.  Where a turn's own text holds a control string, a backslash goes
behind its first character, so the text can't pass for a mark and can be read
back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from candlekit.llm.conversations import with_turns
from candlekit.llm.template import compiled

CONTROLS = ("<s>", "</s>", "[ROLE]", "[INST]", "[/INST]")
TEMPLATE = """<s>{% for turn in turns -%}
{% if turn.role == 'assistant' -%}
{% generation %}{{ turn.text | escape }}{% endgeneration %}</s>
{%- else -%}
{% if turn.role != 'user' %}[ROLE]{{ turn.role | escape }}{% endif %}[INST] {{ turn.text | escape }} [/INST]
{%- endif %}
{%- endfor %}"""
#: One turn as ``TEMPLATE`` writes it.
TURN = re.compile(r"(?:\[ROLE\](?P<role>.*?))?\[INST\] (?P<text>.*?) \[/INST\]|(?P<answer>.*?)</s>", re.DOTALL)


class Controls:
    """Escapes control strings.  Their first characters must stand nowhere else in any of them."""

    def __init__(self, strings: tuple[str, ...] = CONTROLS) -> None:
        if any(s[0] in other[1:] for s in strings for other in strings) or any("\\" in s for s in strings):
            raise ValueError("a control string's first character may stand only at the start of control strings")
        any_of = "|".join(rf"(?<={re.escape(s[0])}){{}}(?=\\*{re.escape(s[1:])})" for s in strings)
        self.gaps, self.escapes = re.compile(any_of.replace("{}", "")), re.compile(any_of.replace("{}", r"\\"))

    def escape(self, text: str) -> str:
        return self.gaps.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self.escapes.sub("", text)


def formatted(conversations: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """``conv_id``, ``text`` and ``loss_spans`` (``start``, ``end`` in code points), one row per conversation.

    ``conversations`` has one row per turn, taken as ``with_turns`` states.  The template sees ``turns``, each with
    ``role`` and ``text``, and the filter ``escape``.  An empty table gives no rows.
    """

    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rendered = compiled(template, {"escape": Controls(controls).escape})
        for frame in frames:
            out = [rendered(turns=[dict(zip(("role", "text"), t.values(), strict=True)) for t in turns]) for turns in frame["turns"]]
            spans = [[{"start": a, "end": b} for a, b in found] for _, found in out]
            yield pd.DataFrame({"conv_id": frame["conv_id"], "text": [text for text, _ in out], "loss_spans": spans})

    return with_turns(conversations).mapInPandas(
        render, "conv_id long, text string, loss_spans array<struct<start: long, end: long>>"
    )


def turns_in(text: str, controls: Controls) -> list[tuple[str, str]]:
    """The (role, text) pairs from which ``TEMPLATE`` made ``text``."""
    return [
        ("assistant", controls.unescape(m["answer"]))
        if m["answer"] is not None
        else (controls.unescape("user" if m["role"] is None else m["role"]), controls.unescape(m["text"]))
        for m in TURN.finditer(text, len("<s>"))
    ]


def format_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns and the text under the loss mask."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        controls = Controls()
        for frame in frames:
            rows = []
            for conv, text, spans in zip(frame["conv_id"], frame["text"], frame["loss_spans"], strict=True):
                turns = turns_in(text, controls)
                learned = "".join(controls.unescape(text[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in (said, learned)]
                rows.append((conv, len(turns), digests[0], len(learned), digests[1], len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted(conversations).mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
