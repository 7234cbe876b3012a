"""Text preprocessing for language models: identify, deduplicate, scrub, score, tokenise and pack.

Operators take a DataFrame with `doc_id` and `text`. They read no other columns unless documented,
and use their own intermediate column names, so extra input columns never cause conflicts.
"""
