"""Operators that turn a text corpus into training data for language models.

| Module | What it does |
| --- | --- |
| `language` | identifies languages with naive Bayes over character n-grams |
| `jaccard` | joins documents on the Jaccard similarity of their word shingles |
| `decontamination` | detects and removes benchmark passages |
| `pii` | detects PII with patterns and a conditional random field |
| `mixing` | mixes sources to target weights, in shuffled shards |
| `tokens` | counts tokens and stores token IDs in compressed files with random access |
| `bm25` | retrieves the exact top-k documents for each query |
| `chat` | renders conversations and their loss masks with a compiled template |
| `warc` | writes web archives and makes them seekable |

`jobs` runs each operator on a directory of input tables. The rest of the library does not depend
on this package.
"""
