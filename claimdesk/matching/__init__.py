"""Jobs for temporal matching of losses to found objects and spatial matching between stations."""
