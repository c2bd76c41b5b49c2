"""URL parsing and allow/block rules based on host and path."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths starting with ``path`` on a host and its subdomains."""

    host: str
    path: str
    blocks: bool

    @property
    def name(self) -> str:
        """The host and path prefix, e.g. ``example.org/docs/``."""
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the host and lowercase its ASCII letters, or return an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path without query or fragment, or return an empty string if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return ``name`` and ``blocks`` of the longest matching rule (the first on ties), or null."""
    candidates = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.blocks).alias("blocks")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<name:string,blocks:boolean>")
    )
