"""Distributed matrix products, decompositions and solvers on Spark."""
