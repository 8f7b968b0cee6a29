"""Text-corpus preparation: filtering, deduplication, extraction, scanning and tokenisation."""
