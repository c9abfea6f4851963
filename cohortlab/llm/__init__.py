"""Training-data operators: language, quality and toxicity models, tokenising,
near-duplicates, fingerprints, packing, chat repair and language-model scores."""
