"""Operators that prepare text for training language models: each works on a whole table, as Spark jobs.

- ``personal_data``: find e-mail and IP addresses, card and phone numbers, and more of the same by their contexts.
- ``licenses``: find license notices by their wording.
- ``word_model``: score texts with a hierarchical Pitman-Yor model of the corpus.
- ``languages``: tell the language of a text.
- ``chat``: format conversations as training examples.
- ``near_vectors``: group embeddings that nearly coincide.
- ``mixing``: mix sources in given proportions.
- ``packing``: pack tokenised texts into sequences of a fixed length.
- ``near_texts``: group texts that share most of their wording.
- ``top_vectors``: exact search for the highest inner products.
- ``url_rules``: judge addresses of web pages by pattern rules.
- ``phrases``: find the words that stand together most in each language.
- ``resampling``: draw documents that resemble a target collection.

``queries`` applies them to the tables of a data folder.  Steps that Spark's functions cannot express run as
vectorised NumPy code on Arrow batches. Their functions travel with the tasks, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
