"""Readers for filings, provider lists, census blocks and published layers."""
