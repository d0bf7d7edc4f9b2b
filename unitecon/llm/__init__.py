"""Jobs that turn raw text, web pages and vectors into language-model training data."""
