"""Bootstrap training data for the secret scanner before hand-labelled findings are available.

Rule matches in a corpus sample are labelled as secrets unless they are purely numeric. To cover
other formats and provide negative examples, synthetic secrets and hard negatives are injected into
contexts from the same sample. None of the generated values is a real credential.
"""

import math
import string
import uuid
import zlib
from functools import partial
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.corpus import select_texts, sample_by_hash
from starforge.llm.secret_rules import CONTEXT_CHARACTERS, candidates, find_rule_matches
from starforge.llm.tasks import map_texts

FINDINGS_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)

_BASE62 = string.ascii_letters + string.digits
_BASE36 = string.ascii_uppercase + string.digits
# API key prefixes and alphabets used by common services.
_KEY_PREFIXES = (
    "",
    "",
    "",
    "ghp_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "AIza",
    "npm_",
    "eyJ",
)
_KEY_ALPHABETS = (_BASE62, _BASE62 + "+/", _BASE62 + "-_", _BASE36, _BASE36.lower())
_SECRET_NAMES = (
    "password pwd pass passphrase secret_key access_key auth credential token".split()
)
_NON_SECRET_NAMES = "name id user path file version date host class method count order size mode".split()


def bootstrap_findings(
    docs: DataFrame, sample_size: int = 2000, drawn: int = 12_000
) -> DataFrame:
    """Generate findings from about ``sample_size`` documents and about ``drawn`` synthetic values."""
    num_docs = docs.count()
    values_per_doc = math.ceil(drawn / max(min(num_docs, sample_size), 1))
    sample = sample_by_hash(select_texts(docs), "doc_id", sample_size, num_docs)
    return map_texts(
        sample,
        partial(_generate_findings, drawn_per_text=values_per_doc),
        FINDINGS_SCHEMA,
    )


def _generate_findings(batch: pa.RecordBatch, drawn_per_text: int) -> list:
    findings = [
        (
            "value" if match.kind == "assign" else "token",
            match.before,
            match.value,
            match.after,
            True,
        )
        for match in find_rule_matches(batch["text"])
        if not match.value.isdigit()
    ]
    snippets, injected_spans = [], []
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
        rng = Random(zlib.crc32(f"{doc_id} {text}".encode()))
        for _ in range(drawn_per_text):
            is_secret = rng.random() < 0.4
            prefix, value, suffix = (
                _generate_secret(rng)
                if is_secret
                else _generate_hard_negative(rng, text)
            )
            offset = rng.randint(0, len(text))
            before = text[max(offset - CONTEXT_CHARACTERS, 0) : offset] + rng.choice(
                "  \n"
            )
            before = rng.choice([before, before, before, ""]) + prefix
            after = rng.choice(["", " ", " ", "\n", ". ", ", "])
            snippets.append(
                before
                + value
                + suffix
                + (after and after + text[offset:][:CONTEXT_CHARACTERS])
            )
            injected_spans.append((len(before), len(before) + len(value), is_secret))
    for candidate in candidates(pa.array(snippets, pa.string())):
        start, end, is_secret = injected_spans[candidate.row]
        if candidate.start < end and start < candidate.end:
            findings.append(
                (
                    candidate.kind,
                    candidate.before,
                    candidate.value,
                    candidate.after,
                    is_secret,
                )
            )
    return list(zip(*findings))


def _generate_secret(rng: Random) -> tuple[str, str, str]:
    """Generate (prefix, value, suffix) for a standalone or assigned key, or an assigned password."""
    if rng.random() < 0.3:
        alphabet = _BASE62 + rng.choice(["", "!@#$%^&*?"])
        strong_password = "".join(rng.choices(alphabet, k=rng.randint(8, 20)))
        weak_password = (
            _random_letters(rng).title()
            + str(rng.randint(10, 9999))
            + rng.choice("!?#$*")
        )
        return _format_assignment(
            rng,
            _SECRET_NAMES,
            rng.choice([strong_password, strong_password, weak_password]),
        )
    body = "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(18, 64)))
    key = rng.choice(_KEY_PREFIXES) + body + rng.choice(["", "", "", "=", "=="])
    assignment = _format_assignment(rng, _SECRET_NAMES + _NON_SECRET_NAMES[:2], key)
    return rng.choice([("", key, ""), ("", key, ""), ("Bearer ", key, ""), assignment])


def _generate_hard_negative(rng: Random, text: str) -> tuple[str, str, str]:
    """Generate a non-secret with digits or mixed case: an identifier, number, path or placeholder."""
    offset = rng.randint(0, len(text))
    words = [
        word for word in text[offset : offset + 200].lower().split() if word.isalpha()
    ]
    a, b, c = rng.choices(
        [*words, *_NON_SECRET_NAMES, _random_letters(rng), _random_letters(rng)], k=3
    )
    number = rng.randint(0, 99)
    year = rng.randint(1990, 2030)

    def generate_digit_groups(num_groups: int, max_digits: int, separator: str) -> str:
        return separator.join(
            str(rng.randrange(10**max_digits)) for _ in range(num_groups)
        )

    if rng.random() < 0.15:
        placeholders = [
            f"${{{a}_{b}{number}}}".upper(),
            f"<your{a.title()}Here>",
            "0" * 12,
        ]
        lookups = [f"get{a.title()}{b.title()}()", f"{a}.{b}{c.title()}"]
        return _format_assignment(
            rng, _SECRET_NAMES, rng.choice(placeholders + lookups)
        )
    value = rng.choice(
        [
            f"{a}{b.title()}{c.title()}",
            f"{a.title()}{b.title()}{rng.choice([c.title(), number])}",
            f"{a}_{b}_{year}",
            f"{a}_{b}_{number}".upper(),
            f"{a}/{b}{number}/{c}.html",
            f"{a}-{generate_digit_groups(3, 1, '.')}.tar.gz",
            f"{a}.{number}@{b}{generate_digit_groups(1, 1, '')}.{c}.{rng.choice(['com', 'org', 'de'])}",
            f"{year}-{generate_digit_groups(2, 2, '-')}T{generate_digit_groups(3, 2, ':')}",
            generate_digit_groups(1, rng.randint(8, 20), ""),
            generate_digit_groups(4, rng.randint(2, 4), rng.choice(".-")),
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        ]
    )
    return rng.choice(
        [
            ("", value, ""),
            ("", value, ""),
            _format_assignment(rng, _NON_SECRET_NAMES, value),
        ]
    )


def _format_assignment(
    rng: Random, names: list[str], value: str
) -> tuple[str, str, str]:
    name = rng.choice([str.lower, str.upper, str.title])(rng.choice(names))
    quote = rng.choice(["", "", '"', "'"])
    return name + rng.choice(["=", " = ", ": "]) + quote, value, quote


def _random_letters(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
