"""Whole licence texts, named by SPDX identifier; a name with ``_2`` is another printing."""
