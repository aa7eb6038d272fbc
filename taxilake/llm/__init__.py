"""Preparing crawled text for language-model training: filtering, deduplication, tokenizing, scoring, archiving."""
