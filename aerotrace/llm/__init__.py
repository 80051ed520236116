"""Jobs that turn a crawl into language-model training data."""
