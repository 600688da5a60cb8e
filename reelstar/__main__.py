from reelstar.cli import main

raise SystemExit(main())
