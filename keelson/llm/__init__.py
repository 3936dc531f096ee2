"""Corpus preparation for language models: tokenising, chat formatting, de-duplication,
page text extraction, quality and toxicity scoring, language-model scores, benchmark
decontamination and WARC archives."""
