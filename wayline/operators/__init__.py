"""Scalar column functions are in wayline.functions; these are DataFrame operators."""
