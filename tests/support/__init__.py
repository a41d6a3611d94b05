"""Synthetic ledgers and result comparison helpers. All addresses, hashes and keys are fake."""
