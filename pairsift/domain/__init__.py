"""Domain definitions: roster line formats, honour roll criteria and title list entries."""
