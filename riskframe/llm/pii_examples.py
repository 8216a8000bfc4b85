"""Generate labelled examples for an unlabelled corpus by injecting synthetic PII and hard negatives into its text."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from functools import partial
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.examples import bounded_sample
from riskframe.llm.pii_spans import (
    CUES,
    SPANS_TYPE,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from riskframe.llm.tasks import BatchColumns, with_batch_columns, sanitize_text

# In a template, ``<d3>`` expands to 3 random characters from alphabet ``d``, and ``<a3-8>`` to 3-8 from ``a``.
_PLACEHOLDER = re.compile(r"<([a-zA-Z])(\d+)(?:-(\d+))?>")
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "K": string.ascii_uppercase + "234567",
    "x": "0123456789abcdef",
    "m": string.ascii_letters + string.digits,
}

# Templates for values that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "<a3-9>.<a2-9>@<a3-9>.<a2-3>",
        "<a3-9><d0-2> [at] <a3-9> [dot] <a2-3>",
        "<a2-7>.<a3-9>(at)<a3-9>.<a2-3>",
        "<a3-9> AT <a3-9> DOT <a2-3>",
        "<a3-9> @ <a3-9>.<a2-3>",
        "<a3-9>[at]<a3-9>.<a2-3>",
    ),
    "ip": (
        "2001:<x3-4>:<x4>:<x1-4>:<x4>:<x4>:<x3-4>:<x4>",
        "2<x3>:<x3-4>::<x1-4>",
        "1<d2>[.]<d1-2>[.]<d1>[.]1<d1-2>",
    ),
    "card": (
        "<n1><d15>",
        "<n1><d3> <d4> <d4> <d4>",
        "<n1><d3>.<d4>.<d4>.<d4>",
        "<n1><d3>  <d4>  <d4>  <d4>",
    ),
    "phone": (
        "(<n1><d2>) <n1><d2>-<d4>",
        "<n1><d2>-<n1><d2>-<d4>",
        "<n1><d2>.<n1><d2>.<d4>",
        "+1 (<n1><d2>) <d3>-<d4>",
        "+<n1><d1> <d2-3>/<d6-8>",
        "0<n1> <d2> <d2> <d2> <d2>",
        "0<n1><d1> <d4> <d4>",
        "00<n1><d1> <d2-3> <d6-8>",
    ),
    "iban": (
        "<A2>00<d16-20>",
        "<A2>00 <d4> <d4> <d4> <d4> <d2-4>",
        "<A2>00 <A4> <d4> <d4> <d4> <d2>",
    ),
    "ssn": ("<d3>-<d2>-<d4>",),
    "secret": ("<A4><K16>", "<a2-4>_<m24-40>", "<a2>-<m24-48>"),
}
# Templates for values that are PII only when preceded by a matching cue word.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("<d7-11>", "<n1><d2> <d3> <d3-4>", "<n1><d2>-<d4>"),
    "ssn": ("<d9>", "<d3> <d2> <d4>"),
    "secret": ("<x16-24>", "<x32>", "<x40>", "<m8-24>", "<a4-8><d2-4>"),
}
_NON_PII_TEMPLATES = (
    "20<d2>-0<n1>-1<d1>",
    "1<d1>.0<n1>.19<d2>",
    "1<d1>/0<n1>/20<d2>",
    "20<d2>-1<d1>-2<d1> 1<d1>:<d2>:<d2>",
    "19<d2>-20<d2>",
    "19<d2> 19<d2> 20<d2> 20<d2>",
    "978-<d1>-<d3>-<d5>-<d1>",
    "<n1><d0-2>.<d3>.<d3>",
    "<n1><d0-1> <d3> <d3>",
    "<d1-3>.<d5-12>",
    "$<d4-9>.<d2>",
    "<d1-2> <d1-2> <d1-3> <d1-2> <d1-3> <d1-2>",
    "<d3>-<d3>",
    "<d1-2>.<d1>.9<d2>.<d1-3>",
    "<a3-9>@<d1-2>.<d1-2>",
    "<a3-9> @ <a3-9>",
    "<a3-9> @<a3-12>",
    "<A3-9> AT <A3-9>",
    "<A2><d10-18>",
    "<A16-19>",
    "key: <a6-12>",
    "token: <A1><a5-11>",
    "password = <a3-6>_<a3-8>(<a0-5>)",
)
_CONTEXT_WORDS = 200


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 8_000, max_context_docs: int = 200
) -> DataFrame:
    """Generate ``n_examples`` short texts with labelled ``spans``, each mixing synthetic values with corpus words.

    Context words come from at most ``max_context_docs`` documents. Only alphabetic words are used, to keep real,
    unlabelled PII out of the examples. The output is deterministic for a given corpus.
    """
    sampled_ids_df = bounded_sample(docs.select("doc_id"), max_context_docs, "doc_id")
    alphabetic_words = F.regexp_extract_all(
        sanitize_text(), F.lit(r"(?<!\S)\p{L}{1,30}[.,]?(?!\S)"), 0
    )
    context_df = docs.join(F.broadcast(sampled_ids_df), "doc_id", "left_semi")
    context_df = context_df.select(
        F.slice(alphabetic_words, 1, _CONTEXT_WORDS).alias("own")
    )
    words = [
        word
        for row in context_df.orderBy("own").limit(max_context_docs).collect()
        for word in row.own
    ]
    seeds_df = docs.sparkSession.range(n_examples, numPartitions=4)
    examples_df = with_batch_columns(
        seeds_df,
        sanitize_text("id"),
        partial(_inject_synthetic_values, words),
        f"text string, spans {SPANS_TYPE}",
    )
    return examples_df.drop("id")


def _inject_synthetic_values(words: Sequence[str], seeds: pa.Array) -> BatchColumns:
    texts, spans = [], []
    for rng in map(Random, seeds.to_pylist()):
        insert_idx = rng.randint(0, len(words))
        text_spans = []
        text = " ".join(words[max(0, insert_idx - rng.randint(0, 8)) : insert_idx])
        synthetic_values = [_generate_value(rng)]
        # Include adjacent values, which the base patterns miss by reading them as a single overlong value.
        if rng.random() < 0.15:
            synthetic_values = [
                _generate_unambiguous_value(rng, cued=False)
                for _ in range(rng.randint(2, 3))
            ]
        for kind, cue, value in synthetic_values:
            text = f"{text} {cue}{value}"
            text_spans += (
                [Span(kind, len(text) - len(value), len(text))] if kind else []
            )
        suffix = '"' if cue.endswith('"') else rng.choice(("", "", ",", "."))
        texts.append(
            " ".join(
                [text + suffix, *words[insert_idx : insert_idx + rng.randint(0, 4)]]
            )
        )
        spans.append(text_spans)
    return {"text": texts, "spans": spans}


def _generate_value(rng: Random) -> tuple[str | None, str, str]:
    """Return a random ``(kind, cue, value)`` tuple, where ``kind`` is None for non-PII values."""
    neutral_cue = rng.choice(
        ("", _sample_cue(rng, rng.choice(("reference", "figure"))))
    )
    draw = rng.random()
    if draw < 0.4:
        return _generate_unambiguous_value(rng, cued=rng.random() < 0.3)
    if draw < 0.7:
        kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
        value = _fill(rng, rng.choice(_AMBIGUOUS_TEMPLATES[kind]))
        return (
            (kind, _sample_cue(rng, kind), value)
            if rng.random() < 0.5
            else (None, neutral_cue, value)
        )
    if draw < 0.75:
        unvalidated_card = _fill(rng, rng.choice(_UNAMBIGUOUS_TEMPLATES["card"]))
        return (
            "card" if passes_luhn(extract_digits(unvalidated_card)) else None,
            neutral_cue,
            unvalidated_card,
        )
    return None, neutral_cue, _fill(rng, rng.choice(_NON_PII_TEMPLATES))


def _generate_unambiguous_value(rng: Random, cued: bool) -> tuple[str, str, str]:
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in _UNAMBIGUOUS_TEMPLATES.items()
            for template in templates
        ]
    )
    return (
        kind,
        _sample_cue(rng, kind) if cued else "",
        _with_check_digits(kind, _fill(rng, template)),
    )


def _sample_cue(rng: Random, group: str) -> str:
    separators = (
        ("=", ": ", " = ", ' = "')
        if group == "secret"
        else (" ", ": ", " no. ", " is ", " me at ")
    )
    return rng.choice(CUES[group]) + rng.choice(separators)


def _fill(rng: Random, template: str) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        alphabet, min_length, max_length = placeholder.groups()
        return "".join(
            rng.choices(
                _ALPHABETS[alphabet],
                k=rng.randint(int(min_length), int(max_length or min_length)),
            )
        )

    return _PLACEHOLDER.sub(expand_placeholder, template)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return next(
            value[:-1] + check_digit
            for check_digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + check_digit))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
