"""Byte-level BPE encoding and decoding using a tokenization automaton."""
