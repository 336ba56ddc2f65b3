"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrame to DataFrame:

* ``chat`` -- conversations as training text with a loss mask.
* ``pieces`` -- SentencePiece encoding with byte spans, and decoding.
* ``language`` -- the language of each text from labelled words.
* ``archive`` -- web archives of pages in ZIP packages, written and range-read.
* ``nearest`` -- exact top-k inner-product search over quantised vectors.
* ``licences`` -- licences recognised from the order of their sentences.
* ``quality`` -- document quality with priors of the sites documents come from.
* ``neardup`` -- groups of near-duplicate documents.
* ``contamination`` -- benchmark passages in training documents.
* ``token_files`` -- token ids in compact binary files.
* ``whitening`` -- vectors along their principal components, at unit variance.
* ``overlap`` -- documents joined by the share of word runs that they have in common.
* ``spelling`` -- rarer spellings grouped under the word they may stand for.

``queries`` applies them to a folder of tables. ``words``, ``units``, ``sets``,
``graphs`` and ``store`` are shared helpers.
"""
