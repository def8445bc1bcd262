"""Score document quality using rules, a trained classifier and a language model."""
