"""DataFrame-to-DataFrame transformations of feeds, order books and bars."""
