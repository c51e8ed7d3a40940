"""Domain steps and pipelines of the renewal price audit."""
