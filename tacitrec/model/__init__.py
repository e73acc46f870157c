"""The two-branch neural recommender: weight tables, task-level computation and training with Adam.

The architecture follows He et al. (WWW 2017). Each user and item has one embedding. The leading dimensions
of the two embeddings are multiplied element-wise and the rest pass through an MLP. A single output layer
combines both branches into a logit.
"""
