"""Jobs that train on historical issues and make predictions about later ones."""
