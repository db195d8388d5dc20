"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of texts, conversations or vectors, and the job that
applies it to a table folder:

* ``shards``         -- Hilbert-curve order over metadata, cut into equal shards
* ``quality``        -- quadratic discriminant over document statistics
* ``chat``           -- turn-order machine and template for conversations
* ``overlap``        -- benchmark passages found through suffix arrays
* ``secrets``        -- credentials found by pattern and by learned format
* ``pieces``         -- SentencePiece merge encoding and decoding
* ``ngram_join``     -- documents with nearly equal shingle sets
* ``vector_groups``  -- vectors within a cosine threshold
* ``suffix_model``   -- variable-length context language model
* ``token_counts``   -- token counts by array merging
* ``fill_middle``    -- texts reordered for fill-in-the-middle training
* ``word_runs``      -- stretches of words that repeat themselves
* ``curriculum``     -- sources mixed to target sizes over the course of training

``texts`` and ``components`` hold what they share.
"""
