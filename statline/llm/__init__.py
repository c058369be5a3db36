"""Training-data operators over text tables: formatting, deduplication,
scoring, tokenisation, archiving and decontamination."""
