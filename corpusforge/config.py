"""Rules and limits of a corpus build.

All rule tables are plain data held in one frozen :class:`CorpusConfig`, so a
team can change a list without touching the plans.  The defaults reproduce the
mainframe corpus: three catalog languages, four repository-export languages,
the line and token gate and the permissive-license keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from importlib import resources
from types import MappingProxyType
from typing import Iterable, Mapping

# Extension allow-lists of the file catalog, keyed by the upper-cased language
# that was requested.  A requested language without a list keeps every file.
CATALOG_EXTENSIONS: Mapping[str, tuple[str, ...]] = MappingProxyType({
    "COBOL": ("cbl", "cob", "cobol", "cpy", "ccp", "wks", "pco"),
    "REXX": ("rexx", "rex", "rx", "rxj", "pprx", "orx", "rexg", "exec"),
    "RPGLE": ("rpgle", "sqlrpgle", "rpg", "dds"),
})

# Extensions of the repository export and the language each one names.
REPO_EXTENSIONS: Mapping[str, tuple[str, ...]] = MappingProxyType({
    "JCL": ("jcl", "job", "proc", "prc", "cntl"),
    "PL/I": ("pli", "pl1", "plinc"),
    "HLASM": ("hla", "hlasm", "assemble"),
    "BMS": ("bms", "bmc"),
})

# Extra extension-to-language entries used when naming a file's language but
# not when deciding which paths to keep.
EXTRA_LANGUAGE_EXTENSIONS: Mapping[str, str] = MappingProxyType({"asm": "HLASM"})

UNKNOWN_LANGUAGE = "UNKNOWN"
DEFAULT_LANGUAGES: tuple[str, ...] = ("COBOL", "REXX", "RPGLE")
DEFAULT_EXPORT_LANGUAGES: tuple[str, ...] = ("REXX",)
HOST_URL = "https://github.com"

# Values of the corpus ``source`` column for each input.
SOURCE_CATALOG = "stack"
SOURCE_REPO_TABLES = "bigquery"


def language_list(languages: Iterable[str] | str) -> list[str]:
    """Requested languages as a list; a single name is one language, not its letters."""
    return [languages] if isinstance(languages, str) else list(languages)


def load_permissive_licenses() -> frozenset[str]:
    """Return the lower-case permissive license keys shipped with the package."""
    text = resources.files("corpusforge.data").joinpath("permissive_licenses.txt").read_text("utf-8")
    return frozenset(
        line.strip() for line in text.splitlines() if line.strip() and not line.startswith("#")
    )


@dataclass(frozen=True)
class Limits:
    """The shared size gate: line range (inclusive) and token ceiling."""

    min_lines: int = 10
    max_lines: int = 10_000
    max_tokens: int = 128_000
    # Repository blobs must be strictly smaller than this many bytes.
    max_blob_size: int = 2_000_000


@dataclass(frozen=True)
class CorpusConfig:
    """Everything a build needs besides its inputs.

    ``repo_content_format`` says whether repository content is ``"base64"`` or
    ``"plain"`` text, and ``repo_charset`` how its bytes are read.
    ``max_unreadable_fraction`` turns a mostly unreadable catalog into an
    error instead of a silently small corpus.
    """

    catalog_extensions: Mapping[str, tuple[str, ...]] = CATALOG_EXTENSIONS
    repo_extensions: Mapping[str, tuple[str, ...]] = REPO_EXTENSIONS
    extra_language_extensions: Mapping[str, str] = EXTRA_LANGUAGE_EXTENSIONS
    permissive_licenses: frozenset[str] = field(default_factory=load_permissive_licenses)
    limits: Limits = Limits()
    repo_content_format: str = "base64"
    repo_charset: str = "ISO-8859-1"
    suffix_ignore_case: bool = False
    license_exact_only: bool = False
    # When set, a build fails if more than this share of the catalog rows whose
    # object was fetched turn out unreadable (such as when the store cannot be read).
    max_unreadable_fraction: float | None = None
    # Partitions for fetching and decoding stored objects; the blob store is
    # shuffled into this many.  None uses spark.sql.shuffle.partitions.
    object_partitions: int | None = None
    # Bits of the filter that leaves out stored objects and blobs nobody asks for
    # before they are shuffled; take at least ten times the objects asked for.
    wanted_bits: int = 1 << 26

    @property
    def repo_extension_list(self) -> tuple[str, ...]:
        """All repository-export extensions, in rule order."""
        return tuple(e for exts in self.repo_extensions.values() for e in exts)

    def repo_language_map(self) -> dict[str, str]:
        """Extension to language, including the extra naming-only entries."""
        out = {e: lang for lang, exts in self.repo_extensions.items() for e in exts}
        out.update(self.extra_language_extensions)
        return out
