"""Prepare text corpora for language-model training: filter, deduplicate, decontaminate, mix.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
its docstring says otherwise, each operator follows these rules:

- The result keeps the input rows and columns and adds the operator's output columns. An input
  column with the same name as an output column is replaced; no other names can collide.
- Null text is treated as an empty string, and an empty input produces an empty output.
- Texts are processed in full, so task memory is proportional to the longest text in the task.
- Rows sharing a ``doc_id`` are duplicates of one document. The document is counted once, and all
  of its rows get the same result. Ties between documents go to the smaller ``doc_id``.
- Rows with a null ``doc_id`` are scored as usual but excluded from training. Operators that
  compare documents with each other leave them unchanged.

Nothing else in the library depends on this package.
"""
