"""Operators for preparing training text: language, toxicity and secret
screening, duplicate removal, benchmark decontamination, tokenising, URL
reputation and nearest-neighbour search."""
