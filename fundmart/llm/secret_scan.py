"""Secret scan: fixed credential patterns plus strings that zstandard finds novel.

Three patterns report assigned passwords and tokens, access key ids and long hexadecimal
runs. Beyond them, a long unbroken string that follows a word like ``password`` or
``bearer`` is a candidate. It is reported when it adds many bytes to the compressed size
of its surroundings, with a dictionary of common identifiers primed: names and words
compress well, random keys do not. The parts of a dotted token and the lines of a key
share the word before the first of them.

A first look over whole blocks as byte arrays finds the texts that can hold a match;
only those run through the patterns.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from fundmart.llm.corpus import map_texts, read_corpus
from fundmart.llm.textblocks import TextBlock

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "novel")

CONTEXT = re.compile(
    r"pass(?:word|wd|phrase|code)?|pwd|secret|token|credential|bearer|authori[sz]ation|(?:api|access|private|signing|encryption)[ _-]?key",
    re.IGNORECASE | re.ASCII,
)
CONTEXT_CHARS = 40
SURROUNDING_CHARS = 200
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
JOINT = re.compile(r"\.(?:[A-Za-z0-9+/_=-]{0,15}\.)*|\r?\n[ \t]*|(?:\\r)?\\")
"""What separates parts of one secret: a dot, short parts included, or a line break, also a written-out one."""
LAST_LINE = re.compile(r"(?:\r?\n[ \t]*|(?:\\r)?\\n)([A-Za-z0-9+/=]{1,15})(?=(?:\r?\n[ \t]*|(?:\\r)?\\n)-----END)")
"""The end of a key, too short for a candidate."""
MIN_NOVELTY = 0.6
"""Marginal compressed bytes per character from which a candidate is reported."""

IDENTIFIERS = """
self this return import from class function const let var public private static void string int
def print format config settings environment production development localhost database connection
username user_name password secret token api_key access_key private_key client_id client_secret
authorization bearer credential credentials certificate signature session cookie request response
header headers content-type application/json utf-8 base64 encode decode encrypt decrypt hash
https://www.example.com/path/to/resource http://localhost:8080/index.html
get_value set_value create_connection update_settings delete_user load_configuration
getElementById addEventListener toString parseInt isinstance implements extends interface
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 the and for with that not are
"""

_HEX_BYTES = np.zeros(256, bool)
_HEX_BYTES[list(b"0123456789abcdef")] = True
_CANDIDATE_BYTES = np.zeros(256, bool)
_CANDIDATE_BYTES[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = True
_CONTEXT_BYTES = re.compile(CONTEXT.pattern.encode(), re.IGNORECASE)


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False)


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that ``text[start:end]`` adds to its surroundings, per character."""
    before, after = text[max(0, start - SURROUNDING_CHARS) : start], text[end : end + SURROUNDING_CHARS]
    size = lambda s: len(_compressor().compress(s.encode("utf-8", "replace")))
    return (size(before + text[start:end] + after) - size(before + after)) / (end - start)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans as (start, kind, end) in code points; ``kind`` indexes ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= 16]
    known, passed, known_end, joined = sorted(found), 0, 0, None
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if not CONTEXT.search(text, max(0, start - CONTEXT_CHARS), start) and (joined is None or not JOINT.fullmatch(text, joined, start)):
            joined = None
            continue
        joined = end
        while passed < len(known) and known[passed][0] < end:
            known_end = max(known_end, known[passed][2])
            passed += 1
        if known_end <= start and novelty(text, start, end) >= MIN_NOVELTY:
            found.append((start, 3, end))
        if last := LAST_LINE.match(text, end):
            found.append((last.start(1), 3, last.end(1)))
    return sorted(found)


def may_hold_secrets(block: TextBlock) -> np.ndarray:
    """For each text, whether any pattern can match it."""
    data, possible = block.data, np.zeros(block.rows, bool)
    starts, ends = block.words(~_HEX_BYTES)
    possible[block.row_of(starts[ends - starts >= 16])] = True
    possible[block.row_of(np.flatnonzero((data == 0x3A) | (data == 0x3D)))] = True
    access = np.flatnonzero(data[:-3] == 0x41)
    access = access[(data[access + 1] == 0x4B) & (data[access + 2] == 0x49) & (data[access + 3] == 0x41)]
    possible[block.row_of(access)] = True
    starts, ends = block.words(~_CANDIDATE_BYTES)
    starts = starts[ends - starts >= 16]
    view = memoryview(data)
    for row, start in zip(block.row_of(starts).tolist(), starts.tolist()):
        if not possible[row] and _CONTEXT_BYTES.search(view[max(0, start - 4 * CONTEXT_CHARS) : start]):
            possible[row] = True
    return possible


def secrets_by_row(block: TextBlock) -> dict[int, tuple[str, list[tuple[int, int, int]]]]:
    """The text and spans of every row with at least one span."""
    found = {}
    for row in np.flatnonzero(may_hold_secrets(block)).tolist():
        text = block.data[block.starts[row] : block.ends[row]].tobytes().decode("utf-8", "replace")
        if spans := find_secrets(text):
            found[row] = text, spans
    return found


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Per document the number of matches per pattern and all spans.

    ``spans`` lists ``kind:start:end`` in code points, ordered by start and comma-joined;
    ``base_sha256`` is the digest of the same list without the novel strings. A null text
    counts as an empty one and a text without secrets has an empty list.
    """
    empty = hashlib.sha256(b"").hexdigest()

    def columns(block: TextBlock, rows: pa.RecordBatch) -> dict:
        counts = np.zeros((len(KINDS), block.rows), np.int64)
        digests, listed = [empty] * block.rows, [""] * block.rows
        for row, (_, spans) in secrets_by_row(block).items():
            for _, kind, _ in spans:
                counts[kind, row] += 1
            digests[row] = hashlib.sha256(_listed([s for s in spans if s[1] < 3]).encode()).hexdigest()
            listed[row] = _listed(spans)
        return {
            "doc_id": rows.column("doc_id"), "n_assign": counts[0], "n_access": counts[1], "n_hex": counts[2],
            "base_sha256": digests, "spans": listed, "n_novel": counts[3],
        }

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_novel long"
    return map_texts(documents.select("doc_id", "text"), columns, schema)


def without_secrets(text: str, spans: list[tuple[int, int, int]], mask: str = "<secret>") -> str:
    """``text`` with every reported span, overlapping ones together, replaced by ``mask``."""
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_secrets(documents: DataFrame) -> DataFrame:
    """All documents, with secrets masked in ``text`` and ``n_chars`` brought up to date.

    Texts without secrets, null ones included, and their other columns stay as they are.
    """

    def columns(block: TextBlock, rows: pa.RecordBatch) -> dict:
        out = {name: rows.column(name) for name in rows.schema.names}
        if found := secrets_by_row(block):
            texts, sizes = out["text"].to_pylist(), out["n_chars"].to_pylist()
            for row, (text, spans) in found.items():
                texts[row] = without_secrets(text, spans)
                sizes[row] = len(texts[row])
            out |= {"text": pa.array(texts, pa.string()), "n_chars": pa.array(sizes, pa.int64())}
        return out

    documents = documents.select("doc_id", "text", "lang", "source", "n_chars")
    return map_texts(documents, columns, "doc_id long, text string, lang string, source string, n_chars long")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all documents for secrets."""
    return scan_secrets(read_corpus(spark, tables_dir, "documents"))
