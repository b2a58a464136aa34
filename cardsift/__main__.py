from cardsift.cli import main

raise SystemExit(main())
