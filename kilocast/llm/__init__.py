"""Text corpus and embedding preprocessing for language model training.

Unless documented otherwise, operators preserve all input rows and columns and append their output
columns. An output column overwrites an input column of the same name; no other names can collide.
"""
