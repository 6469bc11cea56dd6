"""Identify the code version that produced a result."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from morrowcast import __version__

# The LLM corpus operators do not affect forecasts.
_EXCLUDED_PACKAGES = ("llm",)


def _iter_modules(
    directory: Traversable, prefix: str = ""
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        path = prefix + entry.name
        if entry.is_dir() and path not in _EXCLUDED_PACKAGES:
            yield from _iter_modules(entry, f"{path}/")
        elif path.endswith(".py"):
            yield path, entry.read_bytes()


def compute_source_digest(package: Traversable) -> str:
    """Return the SHA-256 digest of a package's module paths and contents. Supports directories and archives."""
    manifest = "".join(
        f"{hashlib.sha256(source).hexdigest()} {path}\n"
        for path, source in sorted(_iter_modules(package))
    )
    return hashlib.sha256(manifest.encode()).hexdigest()


@cache
def code_version() -> str:
    """Return the release version plus a source digest, so code changes are detected even without a version bump."""
    return f"{__version__}+{compute_source_digest(files('morrowcast'))[:16]}"
