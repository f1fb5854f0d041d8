"""Preparation of text corpora for language-model training: duplicates, language,
secrets, page text, source mixture, packing and vector search, each as a Spark job."""
