"""Row-level logic as column expressions.

Only built-in functions are used, so the expressions support whole-stage codegen and work in both batch and streaming.
"""
