"""Header normalization for exported tables."""

from __future__ import annotations


def normalize_header(name: str) -> str:
    """Normalize an exported header to a staged column name.

    The rule, applied in this order: strip surrounding blanks, lower-case,
    spaces and ``/`` become ``_``, then each parenthesis becomes a space.
    The parentheses are replaced last on purpose: ``Condo Parcel or Plat (Y/N)``
    becomes ``'condo_parcel_or_plat_ y_n '``, the spelling the rename table
    expects.  Headers already joined by ``_`` simply lower-case.
    """
    out = name.strip().lower().replace(" ", "_").replace("/", "_")
    return out.replace("(", " ").replace(")", " ")
