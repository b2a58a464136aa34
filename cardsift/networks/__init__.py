"""Graph analyses of cards linked by shared cardholders, shared merchants and reissues."""
