"""Preparing text for language-model training: scoring, de-duplication, search,
licence and personal-data scans, decontamination, mixing, quality and archives."""
