"""Models trained on the same tables to benchmark the hand-written alerts and suggest new ones."""
