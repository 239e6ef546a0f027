"""Operators that prepare text for training language models: fingerprints, near copies, personal data,
toxicity, repeated passages, language-model scores, vector search, source mixing, chat examples, packing, filter
audits, byte-pair encoding, alignment of two tokenizers."""
