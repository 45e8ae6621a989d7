"""Train, tune and evaluate rating models. Training and evaluation rows must have a rating."""
