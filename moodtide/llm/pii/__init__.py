"""Find and redact personal data with built-in functions only.

Patterns propose spans (`candidates`), boosted trees judge them by format and context (`features`,
`model`), and the spans that pass are returned or masked (`spans`).
"""
