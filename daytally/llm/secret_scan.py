"""Secret scans: known credential patterns, and strings that compression finds novel.

Three patterns report assignments, access keys and long hexadecimal strings.  Beyond them,
a string that follows a sensitive word is a candidate.  Its novelty is the number of bytes
it adds to the compressed text around it, with a compressor primed by a dictionary of
common code and identifiers: names and words repeat what is already there, random keys do
not.  Other copies of the candidate don't count as text around it, or a key that stands
twice would hide itself.  Incompressible candidates are reported too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import Column

from daytally.llm.common import text_column

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "novel")

#: A sensitive word, up to 24 characters of syntax or short words, then the candidate.
CANDIDATE = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|secret|token|api[_ -]?key|private[_ -]?key|credentials?|bearer|authorization)"""
    r"""(?:["'`:=>(\s]|\b(?:is|was|key|basic|bearer)\b){1,24}([A-Za-z0-9+/_=.~-]{16,})""", re.I | re.A)

#: Code and identifiers that surround credentials in configuration files and scripts.
IDENTIFIERS = (
    "public static final String private void return import from class function const let var "
    "config.get(os.environ[getenv(process.env.settings.client.connect(host=localhost port= user=username "
    "database= url=https://www.example.com/api/v1/ Authorization: Bearer Content-Type: application/json "
    "access_key_id secret_access_key aws_session_token client_secret client_id refresh_token api_key "
    "password_reset_required password_confirmation password_hash token_type token_expires_at "
    "authentication_token_provider placeholder changeme your_api_key_here xxxxxxxxxxxxxxxxxxxxxxxx "
    "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ 00000000000000000000000000000000 "
).encode()
#: Compressed bytes added per byte from which a string counts as random, and the text around
#: it that it is measured against, in characters.
NOVELTY = 0.7
SURROUNDINGS = 400


class SecretScanner:
    """Finds secrets in whole texts; ``novelty`` is the least share of a candidate's bytes
    that must survive compression."""

    def __init__(self, novelty: float = NOVELTY):
        self.novelty = novelty
        primed = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(
            level=6, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False)

    def marginal_bytes(self, around: str, candidate: str) -> int:
        """Bytes that ``candidate`` adds to the compressed text ``around`` it."""
        base = around.encode("utf-8", "replace")
        return len(self.compressor.compress(base + candidate.encode())) - len(self.compressor.compress(base))

    @staticmethod
    def around(text: str, start: int, end: int) -> str:
        """The text around a candidate, with blanks for other copies of it, whatever marks end them."""
        value = text[start:end].strip("+/_=.~-") or text[start:end]
        blank, reach = " " * len(value), SURROUNDINGS + len(value)  # so that no copy is cut at the edge
        before = text[max(0, start - reach):start].replace(value, blank)
        return before[-SURROUNDINGS:] + text[end:end + reach].replace(value, blank)[:SURROUNDINGS]

    def spans(self, text: str) -> list[tuple[int, int, int, int]]:
        """``(start, kind, end, value_start)`` of every secret, in code points, by start and
        then kind.  Kinds may overlap one another."""
        found = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 12]
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
        found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
        known = sorted((start, end) for start, _, end, _ in found)
        starts, reach = [start for start, _ in known], list(accumulate((end for _, end in known), max))
        for m in CANDIDATE.finditer(text):
            start, end = m.span(1)
            value = m[1]
            if not any(c.isdigit() for c in value) or not any(c.isalpha() for c in value):
                continue
            before = bisect_left(starts, end)
            if before and reach[before - 1] > start:  # overlaps a known secret
                continue
            if self.marginal_bytes(self.around(text, start, end), value) >= self.novelty * len(value):
                found.append((start, 3, end, start))
        return sorted(found)

    def report(self, texts: list[str]) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = self.spans(text)
            counts = [sum(s[1] == k for s in spans) for k in range(4)]
            rows.append((*counts, [f"{KINDS[k]}:{start}:{end}" for start, k, end, _ in spans]))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_novel", "spans"])

    def redact(self, texts: list[str]) -> pd.Series:
        """The texts with every secret value replaced by ``[secret]``, overlapping ones once."""
        out = []
        for text in texts:
            parts, at = [], 0
            for start, end in sorted((value, end) for _, _, end, value in self.spans(text)):
                if start >= at:
                    parts += [text[at:start], "[secret]"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)


def find_secrets(text: Column, novelty: float = NOVELTY) -> Column:
    """Struct of counts by kind and ``spans``, an array of ``kind:start:end`` (code points,
    end exclusive).  A null text has none."""

    def run(texts: list[str]) -> pd.DataFrame:
        return SecretScanner(novelty).report(texts)

    return text_column(run, "n_assign long, n_access long, n_hex long, n_novel long, spans array<string>")(text)


def redact_secrets(text: Column, novelty: float = NOVELTY) -> Column:
    """The text without its secrets; a null text becomes empty."""

    def run(texts: list[str]) -> pd.Series:
        return SecretScanner(novelty).redact(texts)

    return text_column(run, "string")(text)
