"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from adcredit.session import saved

__all__ = ["saved"]
