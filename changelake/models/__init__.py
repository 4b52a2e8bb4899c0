"""Models trained on sales facts and change stream traffic."""
