"""Individual job steps run in isolation, for inspecting a stage or as usage examples."""
