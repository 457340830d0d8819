"""Toxicity scoring with a learned lexicon, fuzzy matching and quotation detection."""
