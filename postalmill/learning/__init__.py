"""Models trained on the postal directory and on clerks' selections."""
