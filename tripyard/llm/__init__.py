"""Preparing web text for language-model training: extraction, filtering, de-duplication, encoding."""
