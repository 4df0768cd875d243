"""Operators that turn a raw document collection into language-model training
data: quality rules and scores, licence and benchmark checks, line and
near-duplicate removal, page extraction, archives and tokenisation."""
