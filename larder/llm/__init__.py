"""Corpus preparation for language-model training, each step a Spark job over whole documents."""
