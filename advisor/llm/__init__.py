"""Preparation of language-model training data: de-duplication, filtering, mixing and packing of documents."""
