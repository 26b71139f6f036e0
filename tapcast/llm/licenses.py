"""License detection using conditional compression.

A text block that contains a license compresses much better when that license is used as the compression dictionary.
Templates are ranked by bytes saved, and those with enough token overlap with the block are then verified by
token-level alignment.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, arrow_udf, make_valid_utf8, sort_array
from pyspark.sql.pandas.types import from_arrow_type

from tapcast.llm.corpus import iter_text_slices, text_or_empty
from tapcast.llm.license_templates import (
    LICENSE_KEYWORD_PATTERN,
    SIGNIFICANT_WORDS,
    TEMPLATES,
)

MIN_SIMILARITY = 0.8
_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_IGNORED_TEXT_PATTERN = re.compile(
    r"(?im)^[^\w\n]{0,12}\d{1,2}[.)](?= )|(?<=under)\W+the\W+terms\W+of\b"
)
_CANONICAL_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
_BLOCK_CACHE_SIZE = 1024


class LicenseFinding(NamedTuple):
    """A license match. `modified` is true if any of the `differences` from the template affects its meaning."""

    start: int
    end: int
    license: str
    modified: bool
    similarity: float
    saved_bytes: int
    differences: list[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Return each row's doc_id, sorted distinct unmodified `licenses`, and all `findings` ordered by offset.

    `templates` are (license ID, text) pairs, and each text must match the keyword regex `cues`. Documents are
    scanned in full regardless of length, and offsets are in code points. Null text yields no findings, duplicate
    rows are each scanned, and other columns are ignored. Requires no shuffle.
    """
    if unmatched_ids := [
        license_id
        for license_id, template in templates
        if not re.search(cues, template)
    ]:
        raise ValueError(
            f"The cues would never find these templates: {', '.join(unmatched_ids)}"
        )
    diff_type = pa.struct({"expected": pa.string(), "found": pa.string()})
    field_types = (
        pa.int32(),
        pa.int32(),
        pa.string(),
        pa.bool_(),
        pa.float64(),
        pa.int32(),
        pa.list_(diff_type),
    )
    findings_type = pa.list_(pa.struct(zip(LicenseFinding._fields, field_types)))

    @arrow_udf(from_arrow_type(findings_type))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates, cues)
        for texts in iter_text_slices(batches):
            candidate_texts = pc.if_else(
                pc.match_substring_regex(texts, cues), texts, ""
            )
            yield pa.array(
                map(scanner.scan, candidate_texts.to_pylist()), findings_type
            )

    scanned = docs.select(
        "doc_id", scan(make_valid_utf8(text_or_empty())).alias("findings")
    )
    license_ids = F.filter("findings", lambda finding: ~finding["modified"])["license"]
    return scanned.select(
        "doc_id", sort_array(array_distinct(license_ids)).alias("licenses"), "findings"
    )


class LicenseScanner:
    """Per-task license scanner that prepares each template as a raw Zstandard dictionary."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        cues: str = LICENSE_KEYWORD_PATTERN,
    ):
        self._cues = re.compile(cues)
        self._names = [license_id for license_id, _ in templates]
        self._wordings = [_tokenize(template)[0] for _, template in templates]
        self._plain = _build_compressor(None)
        self._primed = [_build_compressor(template) for template in self._wordings]
        self._most_saved = [
            max(self._savings(template)[idx], 1)
            for idx, template in enumerate(self._wordings)
        ]
        self._reach = (
            3 * max(len(" ".join(template)) for template in self._wordings) // 2
        )
        self._scan_block = lru_cache(_BLOCK_CACHE_SIZE)(self._scan_block)

    def scan(self, text: str) -> list[LicenseFinding]:
        """Return the license findings in `text`, keeping the longest when findings overlap."""
        findings = [
            finding._replace(start=start + finding.start, end=start + finding.end)
            for start, end in self._blocks(text)
            for finding in self._scan_block(text[start:end])
        ]
        deduplicated = []
        for finding in sorted(findings):
            if not deduplicated or finding.start >= deduplicated[-1].end:
                deduplicated.append(finding)
            elif (
                finding.end - finding.start
                > deduplicated[-1].end - deduplicated[-1].start
            ):
                deduplicated[-1] = finding
        return deduplicated

    def rank(self, tokens: Sequence[str]) -> list[tuple[int, int]]:
        """Return (template index, bytes saved compressing `tokens`) for every template, best candidate first.

        Savings are weighted by their fraction of the template's maximum savings to avoid favoring long templates.
        """
        savings = self._savings(tokens)
        scores = [
            saved * abs(saved) / max_saved
            for saved, max_saved in zip(savings, self._most_saved)
        ]
        ranked_indices = sorted(
            range(len(savings)), key=scores.__getitem__, reverse=True
        )
        return [(idx, savings[idx]) for idx in ranked_indices]

    def _savings(self, tokens: Sequence[str]) -> list[int]:
        data = " ".join(tokens).encode()
        baseline_size = len(self._plain.compress(data))
        return [
            baseline_size - len(compressor.compress(data))
            for compressor in self._primed
        ]

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield bounded (start, end) ranges around keyword matches: narrow for notices, wide for full licenses."""
        for radius in (80, self._reach):
            covered_until = -1
            for match in self._cues.finditer(text):
                if match.start() > covered_until:
                    covered_until = match.start() + radius // 2
                    yield max(match.start() - radius, 0), covered_until + radius

    def _scan_block(self, block: str) -> list[LicenseFinding]:
        """Find the best verified template match, then repeat on the tokens before and after it."""
        tokens, spans = _tokenize(block)
        findings, pending_ranges = [], [(0, len(tokens))]
        while pending_ranges:
            low, high = pending_ranges.pop()
            if low == high or not self._cues.search(
                block, spans[low][0], spans[high - 1][1]
            ):
                continue
            matches = (
                self._confirm(tokens[low:high], *candidate)
                for candidate in self._candidates(tokens[low:high])
            )
            best = max(filter(None, matches), key=_finding_rank_key, default=None)
            if best:
                findings.append(
                    best._replace(
                        start=spans[low + best.start][0],
                        end=spans[low + best.end - 1][1],
                    )
                )
                pending_ranges += [(low, low + best.start), (low + best.end, high)]
        return findings

    def _candidates(self, tokens: Sequence[str]) -> Iterator[tuple[int, int]]:
        """Yield ranked templates, skipping those with too little token overlap to reach `MIN_SIMILARITY`."""
        token_set = set(tokens)
        for template_idx, saved in self.rank(tokens):
            template = self._wordings[template_idx]
            if (
                sum(map(token_set.__contains__, template)) / len(template)
                >= MIN_SIMILARITY
            ):
                yield template_idx, saved

    def _confirm(
        self, tokens: Sequence[str], template_idx: int, saved: int
    ) -> LicenseFinding | None:
        """Verify a template by aligning it around the longest common token run. Returned offsets are in tokens."""
        template = self._wordings[template_idx]
        anchor = SequenceMatcher(
            None, template, tokens, autojunk=False
        ).find_longest_match()
        margin = 1 + len(template) // 4
        low = max(anchor.b - anchor.a - margin, 0)
        window = tokens[low : anchor.b - anchor.a + len(template) + margin]
        ops = SequenceMatcher(None, template, window, autojunk=False).get_opcodes()
        matched_ranges = [
            (start, end) for tag, _, _, start, end in ops if tag == "equal"
        ]
        first = matched_ranges[0][0]
        last = matched_ranges[-1][1]
        similarity = sum(end - start for start, end in matched_ranges) / max(
            len(template), last - first
        )
        if similarity < MIN_SIMILARITY:
            return None
        edits = [
            (template[a:b], window[max(c, first) : min(d, last)])
            for tag, a, b, c, d in ops
            if tag != "equal"
        ]
        modified = any(
            token in SIGNIFICANT_WORDS or token[0].isdigit()
            for old, new in edits
            for token in (*old, *new)
        )
        diffs = [(" ".join(old), " ".join(new)) for old, new in edits if old or new]
        return LicenseFinding(
            low + first,
            low + last,
            self._names[template_idx],
            modified,
            similarity,
            saved,
            diffs,
        )


def _finding_rank_key(finding: LicenseFinding) -> tuple[float, bool]:
    """Score a finding by length, heavily penalizing mismatches so an exact notice outranks a longer fuzzy match."""
    return (finding.end - finding.start) * finding.similarity**4, not finding.modified


def _tokenize(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the normalized word tokens in `text` and their character spans.

    Punctuation and list numbering are dropped, and "under the terms of" is normalized to "under".
    """
    matches = list(
        _WORD_PATTERN.finditer(
            _IGNORED_TEXT_PATTERN.sub(lambda ignored: " " * len(ignored[0]), text)
        )
    )
    tokens = (match[0].lower().removesuffix(".0") for match in matches)
    return [_CANONICAL_SPELLINGS.get(token, token) for token in tokens], [
        match.span() for match in matches
    ]


def _build_compressor(template: Sequence[str] | None) -> zstandard.ZstdCompressor:
    # Pad the dictionary because Zstandard cannot find matches that start in its last eight bytes.
    content = template and f" {' '.join(template)}{' ' * 8}".encode()
    dictionary = content and zstandard.ZstdCompressionDict(
        content, zstandard.DICT_TYPE_RAWCONTENT
    )
    # This strategy stores literals uncompressed. Entropy coding them would obscure the small savings on a notice.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=4
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
